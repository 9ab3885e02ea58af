"""Incremental candle ingest from landed chart payloads.

The candle store is append-only Parquet: the stored history plus one folder of appended files, which are laid out by
base, period and date, so that a screen or an append opens only the files it can need.
A run decodes payloads, quarantines rejects, keeps one row per new key (earliest fetch, then earliest
element of its body) and appends only keys not already stored, so a rerun appends nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick import params, schemas
from candlewick.functions.timeutil import ts_lit
from candlewick.operators.candles import select_series
from candlewick.session import shared_dir
from candlewick.sources import payloads as pl
from candlewick.sources import store

CANDLE_COLUMNS = [f.name for f in schemas.CANDLES.fields]


LAYOUT = ("base", "period", "date")


def read_candles(spark: SparkSession, paths: list[str], first=None, last=None) -> DataFrame:
    """The candle table spread over several folders (stored history, appended files), laid out by date or not.

    With ``first`` and ``last`` (time columns) only rows between them are read, and only folders of their dates.
    """
    dated = T.StructType([*schemas.CANDLES.fields, T.StructField("date", T.DateType())])
    rows = spark.createDataFrame([], schemas.CANDLES)
    for k, path in enumerate(p for p in paths if _exists(spark, p)):
        part = spark.read.schema(dated).parquet(path)
        if first is not None:
            part = part.filter(F.col("timestamp").between(first, last) & (F.col("date").isNull() | F.col("date").between(F.to_date(first), F.to_date(last))))
        rows = rows.unionByName(part.select(*CANDLE_COLUMNS)) if k else part.select(*CANDLE_COLUMNS)
    return rows


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def ingest_ranges(listings: DataFrame, candles: DataFrame, as_of, base: str = params.BASE,
                  period: int = params.PERIOD, backfill_candles: int = params.BACKFILL_CANDLES) -> DataFrame:
    """Per listed market, the range still to fetch: after the newest stored candle of this period, or a backfill."""
    listed = pl.market_listing(listings, base).select("quote")
    newest = select_series(candles, base, period, as_of).groupBy("quote").agg(F.max("timestamp").alias("_last"))
    start = F.coalesce(
        F.col("_last") + F.make_dt_interval(secs=F.lit(period)),
        ts_lit(as_of, -backfill_candles * period),
    )
    return listed.join(newest, "quote", "left").select("quote", start.alias("range_start"), ts_lit(as_of).alias("range_end"))


def first_writes(decoded: DataFrame) -> DataFrame:
    """One row per candle key: the earliest fetch wins, then the earliest element of its body."""
    key = schemas.CANDLE_KEY
    values = [c for c in CANDLE_COLUMNS if c not in key]
    return (
        decoded.groupBy(*key)
        .agg(F.min_by(F.struct(*values), F.struct("fetched_at", "_element")).alias("_row"))
        .select(*key, "_row.*")
        .select(*CANDLE_COLUMNS)
    )


def new_candles(payloads: DataFrame, stored) -> DataFrame:
    """Rows to append: first writes of keys that the store does not hold yet.

    ``stored(first, last)`` gives the stored candles between two times. Only the stored candles of the new rows' time range are read, however long the history is.
    """
    shared_dir(payloads.sparkSession)
    fresh = first_writes(pl.candle_ingest(payloads, with_position=True)).checkpoint(eager=True)
    first, last = fresh.agg(F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))).first()
    if first is None:
        return fresh
    near = stored(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
    return fresh.join(near.select(*schemas.CANDLE_KEY), schemas.CANDLE_KEY, "left_anti")


def ingest_candles(spark: SparkSession, payloads: DataFrame, candle_paths: list[str], store_dir: str) -> DataFrame:
    """Run one ingest: quarantine rejects, append new candles under ``store_dir``; returns the appended rows.

    Rejects that an earlier run stored are not stored again. The appended rows are checkpointed before the write, so the returned frame is exactly what this
    run wrote; re-evaluating it never re-reads the grown store.
    """
    appended_dir = os.path.join(store_dir, "candles")
    stored = lambda first, last: read_candles(spark, [*candle_paths, appended_dir], first, last)
    rejects, rejects_dir = pl.ingest_rejects(payloads), os.path.join(store_dir, "payload_rejects")
    if store.exists(spark, rejects_dir):
        rejects = rejects.exceptAll(spark.read.schema(rejects.schema).parquet(rejects_dir)).checkpoint(eager=True)
    store.append(rejects, rejects_dir)
    rows = new_candles(payloads, stored).checkpoint(eager=True)
    store.append(rows.withColumn("date", F.to_date("timestamp")), appended_dir, LAYOUT)
    return rows


def appended_dir(store_dir: str) -> str:
    return os.path.join(store_dir, "candles")
