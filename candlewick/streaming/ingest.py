"""Continuous candle ingest: each micro-batch of landed payloads is one ingest run.

The batch's appended rows are written as one batch folder named by the micro-batch id, so a batch
replayed after a restart finds its folder committed and appends nothing twice; the stream's own
checkpoint makes the source resume after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.plans import ingest as pi
from candlewick.sources import payloads as pl
from candlewick.sources import store


def appended_root(store_dir: str) -> str:
    return os.path.join(store_dir, "candles_stream")


def start_payload_ingest(spark: SparkSession, payload_stream: DataFrame, candle_paths: list[str], store_dir: str,
                         checkpoint: str, available_now: bool = True):
    def run(batch: DataFrame, batch_id: int) -> None:
        label = str(batch_id)
        root = appended_root(store_dir)
        if store.batch_committed(spark, root, label):
            return
        store.write_batch(pl.ingest_rejects(batch), os.path.join(store_dir, "payload_rejects"), label)
        stored = lambda first, last: pi.read_candles(spark, candle_paths, first, last).unionByName(
            store.read_log(spark, root, schemas.CANDLES).filter(F.col("timestamp").between(first, last)))
        store.write_batch(pi.new_candles(batch, stored), root, label)

    writer = payload_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def appended(spark: SparkSession, store_dir: str) -> DataFrame:
    return store.read_log(spark, appended_root(store_dir), schemas.CANDLES)
