"""Rolling indicators over candle series.

A series is ``(base, quote, period)`` in timestamp order. Frames count rows, not time: gaps are
ignored and a short history gives a partial frame. An "N-preceding" mean covers N + 1 rows.

Two physical shapes are used:

* every row (``series_indicators``): series are numbered and cut into chunks that carry the rows before
  them, and all frames are evaluated chunk by chunk, whatever the length of a series;
* newest row only (``newest_indicators``): a dense-rank limit keeps the newest ``max frame`` distinct
  timestamps per series. Spark plans it as a partial group limit before the shuffle, so only a few
  hundred rows per series and map task cross the network however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick import params
from candlewick.functions.numbers import relative_range
from candlewick.schemas import SERIES_KEY


def _notional() -> Column:
    return F.col("volume").cast("double") * F.col("average").cast("double")


def _range() -> Column:
    return relative_range(F.col("high"), F.col("low"))


def chunked_rows(df: DataFrame, preceding: int, chunk_rows: int, keys=SERIES_KEY,
                 bucket_seconds: int = 86_400) -> DataFrame:
    """One row per series and timestamp, numbered ``_idx`` 0.. in time order and cut into chunks of
    ``chunk_rows`` rows, each chunk also holding the ``preceding`` rows before it (``_own`` false).

    Exact and skew-proof: repeats are removed by an aggregate on the full key, rows are numbered
    within one-day buckets and shifted by the counts of earlier buckets (a window over a few rows
    per day), and the halo copies let every chunk evaluate its frames alone. However long one
    series is, no task holds more than ``chunk_rows + preceding`` of its rows.
    """
    if chunk_rows <= preceding:
        raise ValueError("chunk_rows must exceed the longest frame")
    from candlewick.operators.candles import distinct_keys

    rows = distinct_keys(df).withColumn("_b", F.floor(F.unix_seconds("timestamp") / bucket_seconds))
    counts = rows.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*keys, "_b", F.coalesce(
        F.sum("_n").over(Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).alias("_off"))
    local = F.row_number().over(Window.partitionBy(*keys, "_b").orderBy("timestamp"))
    numbered = rows.withColumn("_local", local).join(offsets, [*keys, "_b"]).withColumn(
        "_idx", F.col("_off") + F.col("_local") - 1).drop("_b", "_local", "_off")
    own = F.floor(F.col("_idx") / chunk_rows)
    halo = (F.col("_idx") % chunk_rows) >= (chunk_rows - preceding)
    copies = F.when(halo, F.array(own, own + 1)).otherwise(F.array(own))
    return numbered.select("*", F.explode(copies).alias("_chunk")).withColumn("_own", F.col("_chunk") == own)


def series_indicators(df: DataFrame, means: dict[str, int] | None = None, notional: dict[str, int] | None = None,
                      volatility: dict[str, int] | None = None, keys=SERIES_KEY, chunk_rows: int = 250_000) -> DataFrame:
    """Every distinct row of every series with trailing indicators.

    ``means`` maps an output name to a preceding-row count for the mean of non-null ``average``;
    ``notional`` to the sum of ``volume * average``; ``volatility`` to the max of ``(high - low) / low``.
    Every series is cut into chunks of ``chunk_rows`` rows that carry the rows before them
    (``chunked_rows``), so a long series is spread over many tasks, by the same plan at every size.
    """
    frames = list((means or {}).values()) + list((notional or {}).values()) + list((volatility or {}).values())
    chunks = chunked_rows(df, max(frames), chunk_rows, keys)
    out = _indicators(chunks, Window.partitionBy(*keys, "_chunk").orderBy("_idx"), means, notional, volatility)
    return out.filter(F.col("_own")).drop("_idx", "_chunk", "_own")


def _indicators(rows: DataFrame, w, means, notional, volatility) -> DataFrame:
    cols = []
    for name, n in (means or {}).items():
        cols.append(F.avg(F.col("average").cast("double")).over(w.rowsBetween(-n, 0)).alias(name))
    for name, n in (notional or {}).items():
        cols.append(F.sum(_notional()).over(w.rowsBetween(-n, 0)).alias(name))
    for name, n in (volatility or {}).items():
        cols.append(F.max(_range()).over(w.rowsBetween(-n, 0)).alias(name))
    return rows.select("*", *cols)


def newest_rows(df: DataFrame, n: int, keys=SERIES_KEY) -> DataFrame:
    """The newest ``n`` distinct timestamps of each series, one row each, numbered ``_r`` = 1 (newest) .. n.

    Repeated keys share a dense rank, so the limit keeps whole timestamps; the repeats are then
    collapsed to one whole row. Both steps run in the partitions of the single shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("timestamp").desc())
    limited = df.withColumn("_r", F.dense_rank().over(w)).filter(F.col("_r") <= n)
    others = [c for c in df.columns if c not in keys]
    return (
        limited.groupBy(*keys, "_r")
        .agg(F.min(F.struct(*others)).alias("_row"))
        .select(*keys, "_r", "_row.*")
    )


def newest_indicators(df: DataFrame, means: dict[str, int] | None = None, notional: dict[str, int] | None = None,
                      volatility: dict[str, int] | None = None, keys=SERIES_KEY,
                      row_cols=("timestamp", "average", "volume", "high", "low")) -> DataFrame:
    """Per series, the newest row with the trailing indicators computed on it.

    Equal to taking the newest row of ``series_indicators``: the frames of the newest row hold at
    most ``max(n) + 1`` rows, which are exactly the rows the limit keeps.
    """
    frames = list((means or {}).values()) + list((notional or {}).values()) + list((volatility or {}).values())
    tail = newest_rows(df, max(frames) + 1, keys)
    r = F.col("_r")
    aggs = [F.min_by(F.struct(*row_cols), r).alias("_newest")]
    for name, n in (means or {}).items():
        aggs.append(F.avg(F.when(r <= n + 1, F.col("average").cast("double"))).alias(name))
    for name, n in (notional or {}).items():
        aggs.append(F.sum(F.when(r <= n + 1, _notional())).alias(name))
    for name, n in (volatility or {}).items():
        aggs.append(F.max(F.when(r <= n + 1, _range())).alias(name))
    out = tail.groupBy(*keys).agg(*aggs)
    names = [*(means or {}), *(notional or {}), *(volatility or {})]
    return out.select(*keys, *[F.col(f"_newest.{c}").alias(c) for c in row_cols], *names)


SCREEN_MEANS = {"ma_short": params.MA_SHORT, "ma_med": params.MA_MED, "ma_long": params.MA_LONG}
SCREEN_NOTIONAL = {"base_volume_med": params.MA_MED}
SCREEN_VOLATILITY = {"volatility_med": params.MA_MED}
REPORT_MEANS = {"ma10": params.MA10, "ma30": params.MA_MED, "ma200": params.MA_LONG}
REPORT_VOLATILITY = {"volatility": params.MA_MED}


def moving_averages(series: DataFrame) -> DataFrame:
    """Short, medium and long trailing means of ``average`` for every row: quote, timestamp, ma_short, ma_med, ma_long."""
    return series_indicators(series, means=SCREEN_MEANS).select("quote", "timestamp", *SCREEN_MEANS)


def rolling_notional(series: DataFrame) -> DataFrame:
    """Trailing 31-row sum of ``volume * average`` for every row."""
    return series_indicators(series, notional=SCREEN_NOTIONAL).select("quote", "timestamp", "base_volume_med")


def rolling_volatility(series: DataFrame) -> DataFrame:
    """Trailing 31-row maximum of the relative bar range for every row."""
    return series_indicators(series, volatility=SCREEN_VOLATILITY).select("quote", "timestamp", "volatility_med")


def screen_indicators(series: DataFrame, short: int = params.MA_SHORT, med: int = params.MA_MED, long: int = params.MA_LONG) -> DataFrame:
    """Newest row per series with ma_short, ma_med, ma_long, base_volume_med and volatility_med, over so many preceding rows."""
    means = {"ma_short": short, "ma_med": med, "ma_long": long}
    return newest_indicators(series, means, {"base_volume_med": med}, {"volatility_med": med})


def trend_snapshot(series: DataFrame) -> DataFrame:
    """Newest row of one series with 10/30/200-preceding means, ``diff = average - ma10`` and the trend flag."""
    ind = newest_indicators(series, REPORT_MEANS)
    return ind.select(
        "timestamp",
        (F.col("average").cast("double") - F.col("ma10")).alias("diff"),
        "average",
        "ma10",
        "ma30",
        "ma200",
        # Null AND false would be false: without a mean there is no verdict.
        F.when(F.col("ma10").isNotNull() & F.col("ma30").isNotNull() & F.col("ma200").isNotNull(),
               (F.col("ma10") > F.col("ma30")) & (F.col("ma30") > F.col("ma200"))).alias("trending"),
    )


def latest_moving_averages(candles: DataFrame) -> DataFrame:
    """Newest 10/30/200-preceding means per quote over all its series (any base and period).

    Per series the newest row is computed with the bounded-limit plan; among a quote's series the
    newest timestamp wins, then the smallest base, then the smallest period.
    """
    per_series = newest_indicators(candles, REPORT_MEANS, row_cols=("timestamp",))
    w = Window.partitionBy("quote").orderBy(F.col("timestamp").desc(), F.col("base").asc(), F.col("period").asc())
    return (
        per_series.withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .select("quote", "base", "period", "timestamp", "ma10", "ma30", "ma200")
    )
