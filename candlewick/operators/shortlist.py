"""Shortlist operators: ranking, hand-picked additions and draining."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timeutil import ts_lit


def ranked(shortlist: DataFrame, name: str = "rank") -> DataFrame:
    """Adds 1.. by descending confidence, ties by quote ascending.

    The shortlist holds at most one row per market, so this small global ordering is cheap.
    """
    w = Window.orderBy(F.col("confidence").desc(), F.col("quote").asc())
    return shortlist.withColumn(name, F.row_number().over(w).cast("int"))


def rank_shortlist(shortlist: DataFrame) -> DataFrame:
    return ranked(shortlist).select("quote", "confidence", "target", "rank")


def hand_picked(spark, entries: list[tuple], as_of) -> DataFrame:
    """Entries ``(quote, average, target, confidence)`` stamped with the run time."""
    from candlewick import schemas

    df = spark.createDataFrame([(q, None, float(a), float(t), float(c)) for q, a, t, c in entries], schemas.SHORTLIST)
    return df.withColumn("timestamp", ts_lit(as_of))


def shortlist_add(shortlist: DataFrame, entries: DataFrame) -> DataFrame:
    """The shortlist with ``entries`` added; an entry replaces an existing row of its quote."""
    cols = shortlist.columns
    return shortlist.join(entries.select("quote"), "quote", "left_anti").select(*cols).unionByName(entries.select(*cols))
