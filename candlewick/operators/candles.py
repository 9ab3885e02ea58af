"""Selections over the candle table and per-series bookkeeping.

Candles are keyed by ``(base, quote, period, timestamp)``; the key is not enforced, so operators that
must count a key once say so and remove repeats without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.timeutil import ts_lit
from candlewick.schemas import CANDLE_KEY, SERIES_KEY


def select_series(candles: DataFrame, base: str | None = None, period: int | None = None, as_of=None,
                  lookback_seconds: int | None = None, quotes: list[str] | None = None) -> DataFrame:
    """Candles of one pricing currency and period, optionally a symbol list and a time range.

    The range is ``as_of - lookback < timestamp <= as_of``. Every predicate is a literal comparison,
    so it reaches the Parquet scan as a pushed filter (and prunes partitions on a partitioned store).
    """
    cond = F.lit(True)
    if base is not None:
        cond = cond & (F.col("base") == base)
    if period is not None:
        cond = cond & (F.col("period") == period)
    if quotes is not None:
        cond = cond & F.col("quote").isin(list(quotes))
    if as_of is not None:
        cond = cond & (F.col("timestamp") <= ts_lit(as_of))
        if lookback_seconds is not None:
            cond = cond & (F.col("timestamp") > ts_lit(as_of, -lookback_seconds))
    return candles.filter(cond)


def distinct_keys(candles: DataFrame) -> DataFrame:
    """One row per candle key; where repeats differ, the smallest by its value columns (nulls first)
    is kept as a whole row, so the choice does not depend on partitioning.

    A hash aggregate on the full key: the shuffle spreads even a hot market over all partitions.
    """
    others = [c for c in candles.columns if c not in CANDLE_KEY]
    if not others:
        return candles.select(*CANDLE_KEY).distinct()
    return (
        candles.groupBy(*CANDLE_KEY)
        .agg(F.min(F.struct(*others)).alias("_row"))
        .select(*CANDLE_KEY, "_row.*")
        .select(*candles.columns)
    )


def recent_candles(candles: DataFrame, base: str, period: int, quotes: list[str], lookback_seconds: int,
                   as_of) -> DataFrame:
    """Recent candles of the listed markets, repeats kept as stored: quote, timestamp, volume."""
    return select_series(candles, base, period, as_of, lookback_seconds, quotes).select("quote", "timestamp", "volume")


def last_candle(candles: DataFrame) -> DataFrame:
    """Per series: the newest candle time (the incremental-fetch cursor) and the distinct bar count."""
    return candles.groupBy(*SERIES_KEY).agg(
        F.max("timestamp").alias("last_timestamp"),
        F.count_distinct("timestamp").alias("rows"),
    )


def candle_gaps(candles: DataFrame) -> DataFrame:
    """Bars missing inside each series, as ranges to fetch again.

    Neighbours are found within days first, so a long series is not sorted in one task; only the first bar
    of each day is compared across days.
    """
    day = F.floor(F.unix_seconds("timestamp") / 86_400)
    bars = candles.filter("period > 0").select(*SERIES_KEY, "timestamp").distinct().withColumn("_day", day)
    within = Window.partitionBy(*SERIES_KEY, "_day").orderBy("timestamp")
    days = bars.groupBy(*SERIES_KEY, "_day").agg(F.min("timestamp").alias("_first"))
    next_day = days.select(*SERIES_KEY, "_day", F.lead("_first").over(Window.partitionBy(*SERIES_KEY).orderBy("_day")).alias("_next_day"))
    range_end = F.coalesce(F.lead("timestamp").over(within), "_next_day")
    micros = F.unix_micros("range_end") - F.unix_micros("timestamp")
    return (
        bars.join(next_day, [*SERIES_KEY, "_day"]).withColumn("range_end", range_end)
        .withColumn("missing", F.floor((micros - 1) / (F.col("period") * F.lit(1_000_000).cast("long"))))
        .filter("missing > 0")
        .select(*SERIES_KEY, (F.col("timestamp") + F.make_dt_interval(secs=F.col("period"))).alias("range_start"), "range_end", "missing")
    )


def candle_history(candles: DataFrame, base: str, quote: str, period: int) -> DataFrame:
    """One series in time order, a repeated key once, numbered 1.. from the oldest bar.

    The numbering does not funnel the series through one task: bars are grouped by day, the
    per-day counts (a handful of rows) are summed into offsets, and each day is numbered on its own.
    """
    series = distinct_keys(select_series(candles, base, period, quotes=[quote]).select(*CANDLE_KEY, "average", "volume"))
    return number_in_order(series, "timestamp").select("timestamp", "average", "volume", "position")


def number_in_order(df: DataFrame, order_col: str, bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``position`` = 1 + the number of rows with a smaller ``order_col`` (values must be distinct).

    Exact and parallel: rows are numbered within time buckets, then shifted by the row counts of all
    earlier buckets. Only the per-bucket counts pass through a single small window.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.unix_seconds(F.col(order_col)) / bucket_seconds))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    numbered = bucketed.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)))
    return (
        numbered.join(offsets, "_bucket")
        .withColumn("position", (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_bucket", "_local", "_offset")
    )


def mid_notional(candles: DataFrame, quote: str, lookback_seconds: int, as_of) -> DataFrame:
    """Recent candles of one asset, any base and period, with ``usdt_volume = volume * (high + low) / 2``."""
    volume, high, low = (F.col(c).cast("double") for c in ("volume", "high", "low"))
    return (
        select_series(candles, quotes=[quote], as_of=as_of, lookback_seconds=lookback_seconds)
        .withColumn("usdt_volume", volume * (high + low) / 2.0)
        .orderBy("timestamp")
    )


def traded_candles(candles: DataFrame, trades: DataFrame, base: str, period: int) -> DataFrame:
    """Candles of every market named in the trades table, with no quality or freshness rule.

    A left-semi join on the distinct traded symbols; adaptive execution broadcasts the symbol list
    once it has measured it and falls back to a sort-merge join when it is large.
    """
    traded = trades.select("quote").distinct()
    return select_series(candles, base, period).join(traded, "quote", "left_semi").select(*candles.columns)


def universe_candles(candles: DataFrame, universe: DataFrame, base: str, period: int, as_of) -> DataFrame:
    """The whole history (up to ``as_of``) of the universe markets, repeats kept as stored."""
    return (
        select_series(candles, base, period, as_of)
        .join(universe.select("quote"), "quote", "left_semi")
        .select(*candles.columns)
    )
