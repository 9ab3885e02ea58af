"""Compaction of the store that the five-minute runs keep growing, while they go on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick import schemas
from candlewick.operators.trades import net_changes
from candlewick.plans import trades_log as tl
from candlewick.sources import store

TOP_LEVEL = 99


def compact(spark: SparkSession, snapshot: DataFrame, store_dir: str) -> None:
    """Reduce the trade change log to one net change for each trade, and every other table to one folder.

    What was read is replaced in one commit for each table, so a crash at any point loses and repeats nothing.
    Runs may write meanwhile: their rows stay beside the compacted ones, as a later change has a higher version.
    If another compaction was faster, its result stays.
    """
    for name in store.tables(spark, store_dir):
        root = f"{store_dir.rstrip('/')}/{name}"
        folders = store.folders(spark, root)
        if root == tl.log_root(store_dir.rstrip("/")) and folders:
            log = store.read_folders(spark, root, folders, schemas.TRADE_CHANGES)
            store.swap(net_changes(snapshot, log).select(*schemas.TRADE_CHANGES.fieldNames()), root, list(folders), TOP_LEVEL)
        elif len(folders) > 1:
            store.merge(spark, root, list(folders), TOP_LEVEL)
