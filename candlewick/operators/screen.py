"""The market screen: universe rules, liquidity screens, trend and risk filters, scoring.

``build_shortlist`` is the production screen. Its plan reads the candle table twice: a bounded
lookback scan for the per-market universe aggregates, and a history scan reduced by the newest-rows
limit before its only shuffle. The two per-market results are joined at the end, both small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick import params
from candlewick.functions.numbers import ratio
from candlewick.functions.symbols import is_excluded
from candlewick.functions.timeutil import epoch_seconds, ts_lit
from candlewick.operators import indicators as ind
from candlewick.operators.candles import distinct_keys, select_series


def exclude_leveraged(df: DataFrame, col: str = "quote") -> DataFrame:
    from candlewick.functions.symbols import is_leveraged

    return df.filter(~is_leveraged(F.col(col)))


def exclude_stablecoins(df: DataFrame, col: str = "quote") -> DataFrame:
    from candlewick.functions.symbols import is_stablecoin

    return df.filter(~is_stablecoin(F.col(col)))


def universe_stats(candles: DataFrame, as_of, base: str = params.BASE, period: int = params.PERIOD,
                   lookback_seconds: int = params.LOOKBACK_SECONDS) -> DataFrame:
    """Per quote seen in the lookback: last_timestamp, min_average, rows (distinct timestamps).

    Repeats do not change any of the three, so no key de-duplication pass is needed.
    """
    recent = select_series(candles, base, period, as_of, lookback_seconds)
    return recent.groupBy("quote").agg(
        F.max("timestamp").alias("last_timestamp"),
        F.min("average").alias("min_average"),
        F.count_distinct("timestamp").alias("rows"),
    )


def universe_flags(stats: DataFrame, as_of, max_staleness_seconds: int = params.MAX_STALENESS_SECONDS,
                   min_price: float = params.MIN_PRICE, min_rows: int = params.MA_LONG - params.COVERAGE_SLACK) -> DataFrame:
    """Adds the three quality tests: fresh, priced, covered (null-safe, a null fails)."""
    return stats.select(
        "*",
        F.coalesce(F.col("last_timestamp") > ts_lit(as_of, -max_staleness_seconds), F.lit(False)).alias("fresh"),
        F.coalesce(F.col("min_average") > min_price, F.lit(False)).alias("priced"),
        (F.col("rows") > min_rows).alias("covered"),
    )


def eligible_universe(candles: DataFrame, as_of, base: str = params.BASE, period: int = params.PERIOD, ma_long: int = params.MA_LONG,
                      min_price: float = params.MIN_PRICE, max_staleness_seconds: int = params.MAX_STALENESS_SECONDS) -> DataFrame:
    """Markets fit to screen: not leveraged or stable, fresh, priced above a floor, nearly full coverage of the longest mean."""
    stats = universe_stats(candles.filter(~is_excluded(F.col("quote"))), as_of, base, period, period * ma_long)
    return (
        universe_flags(stats, as_of, max_staleness_seconds, min_price, ma_long - params.COVERAGE_SLACK)
        .filter(F.col("fresh") & F.col("priced") & F.col("covered"))
        .select("quote", "last_timestamp", "min_average", "rows")
    )


def _liquidity(candles: DataFrame, as_of, value, name: str, base: str, period: int,
               floor: float = params.LIQUIDITY_FLOOR) -> DataFrame:
    day = distinct_keys(select_series(candles, base, period, as_of, params.DAY_SECONDS))
    return (
        day.groupBy("quote")
        .agg(F.sum(value).alias(name), F.max("timestamp").alias("_last"))
        .filter((F.col(name) > floor) & (F.col("_last") > ts_lit(as_of, -params.MAX_STALENESS_SECONDS)))
        .select("quote", name)
    )


def liquid_by_volume(candles: DataFrame, as_of, base: str = params.BASE, period: int = params.PERIOD) -> DataFrame:
    """Markets with a candle in the last 30 minutes and a 24-hour summed volume above 3000."""
    return _liquidity(candles, as_of, F.col("volume").cast("double"), "volume_24h", base, period)


def liquid_by_notional(candles: DataFrame, as_of, base: str = params.BASE, period: int = params.PERIOD) -> DataFrame:
    """Markets with a candle in the last 30 minutes and a 24-hour summed ``average * volume`` above 3000."""
    value = F.col("average").cast("double") * F.col("volume").cast("double")
    return _liquidity(candles, as_of, value, "notional_24h", base, period)


def latest_indicators(candles: DataFrame, as_of, base: str = params.BASE, period: int = params.PERIOD,
                      universe: DataFrame | None = None, ma_short: int = params.MA_SHORT, ma_med: int = params.MA_MED,
                      ma_long: int = params.MA_LONG) -> DataFrame:
    """Newest row of each eligible market with its indicators over its whole history; means take so many preceding rows."""
    if universe is None:
        universe = eligible_universe(candles, as_of, base, period, ma_long)
    newest = ind.screen_indicators(select_series(candles, base, period, as_of), ma_short, ma_med, ma_long)
    return newest.join(universe.select("quote"), "quote", "left_semi").select(
        "quote", "timestamp", "average", "volume", "ma_short", "ma_med", "ma_long", "base_volume_med", "volatility_med"
    )


def trending(df: DataFrame, short: str = "ma_short", med: str = "ma_med", long: str = "ma_long"):
    """``average > short > med > long``, all strict; a null anywhere fails."""
    cond = (F.col("average") > F.col(short)) & (F.col(short) > F.col(med)) & (F.col(med) > F.col(long))
    return F.coalesce(cond, F.lit(False))


def safe(min_notional: float = params.MIN_NOTIONAL, max_volatility: float = params.MAX_VOLATILITY):
    cond = (F.col("base_volume_med") > min_notional) & (F.col("volatility_med") < max_volatility)
    return F.coalesce(cond, F.lit(False))


def trend_filter(indicators: DataFrame) -> DataFrame:
    return indicators.filter(trending(indicators)).select("quote", "average", "ma_short", "ma_med", "ma_long")


def risk_filter(indicators: DataFrame) -> DataFrame:
    return indicators.filter(safe()).select("quote", "base_volume_med", "volatility_med")


def score_candidates(indicators: DataFrame, as_of, stop_loss: float = params.STOP_LOSS) -> DataFrame:
    """Stop target and confidence for every row: ``target = average * (1 - stop_loss)``, ``confidence = average / ma_med``.

    ``timestamp`` is the run time, not the candle time.
    """
    return indicators.select(
        "quote",
        ts_lit(as_of).alias("timestamp"),
        "average",
        (F.col("average").cast("double") * (1.0 - stop_loss)).alias("target"),
        ratio(F.col("average"), F.col("ma_med")).alias("confidence"),
    )


def build_shortlist(candles: DataFrame, as_of, base: str = params.BASE, period: int = params.PERIOD, *, ma_short: int = params.MA_SHORT,
                    ma_med: int = params.MA_MED, ma_long: int = params.MA_LONG, min_price: float = params.MIN_PRICE,
                    max_staleness_seconds: int = params.MAX_STALENESS_SECONDS, min_notional: float = params.MIN_NOTIONAL,
                    max_volatility: float = params.MAX_VOLATILITY, stop_loss: float = params.STOP_LOSS) -> DataFrame:
    """The production screen: universe, indicators, trend and risk filters, scores.

    Means, notional and volatility take ``ma_...`` preceding rows. The other keywords are the limits of the universe
    (``min_price``, ``max_staleness_seconds``) and of the risk filter, and how far below its price a market's stop sits.
    """
    universe = eligible_universe(candles, as_of, base, period, ma_long, min_price, max_staleness_seconds)
    latest = latest_indicators(candles, as_of, base, period, universe, ma_short, ma_med, ma_long)
    return score_candidates(latest.filter(trending(latest) & safe(min_notional, max_volatility)), as_of, stop_loss)


def screen_diagnostics(candles: DataFrame, as_of, base: str = params.BASE, period: int = params.PERIOD) -> DataFrame:
    """Per market seen in the lookback, which rules it passes; trend and risk only for universe markets."""
    stats = universe_flags(universe_stats(candles, as_of, base, period), as_of)
    newest = ind.screen_indicators(select_series(candles, base, period, as_of))
    joined = stats.join(newest, "quote", "left")
    excluded = is_excluded(F.col("quote"))
    in_universe = ~excluded & F.col("fresh") & F.col("priced") & F.col("covered")
    trend = F.when(in_universe, trending(joined))
    risk = F.when(in_universe, safe())
    return joined.select(
        "quote",
        excluded.alias("excluded"),
        "fresh",
        "priced",
        "covered",
        trend.alias("trending"),
        risk.alias("safe"),
        F.coalesce(trend & risk, F.lit(False)).alias("shortlisted"),
    )


def _report_newest(candles: DataFrame, as_of, universe: DataFrame, volatility: bool) -> DataFrame:
    series = select_series(candles, params.BASE, params.PERIOD, as_of)
    newest = ind.newest_indicators(series, ind.REPORT_MEANS, volatility=ind.REPORT_VOLATILITY if volatility else None)
    return newest.join(universe.select("quote"), "quote", "left_semi")


def trend_ranking(candles: DataFrame, as_of) -> DataFrame:
    """Notional-liquid markets in a 10/30/200 uptrend, ranked by ``average / ma30``; volatility reported only."""
    newest = _report_newest(candles, as_of, liquid_by_notional(candles, as_of), volatility=True)
    kept = newest.filter(trending(newest, "ma10", "ma30", "ma200"))
    strength = ratio(F.col("average"), F.col("ma30"))
    w = Window.orderBy(strength.desc(), F.col("quote").asc())
    return kept.select("quote", "average", "volatility", "ma10", F.row_number().over(w).cast("int").alias("rank"))


def volume_shortlist(candles: DataFrame, as_of) -> DataFrame:
    """Volume-liquid markets in a 10/30/200 uptrend, scored by ``average / ma30``, without a target."""
    newest = _report_newest(candles, as_of, liquid_by_volume(candles, as_of), volatility=False)
    kept = newest.filter(trending(newest, "ma10", "ma30", "ma200"))
    return kept.select("quote", ts_lit(as_of).alias("timestamp"), "average",
                       ratio(F.col("average"), F.col("ma30")).alias("confidence"))


def run_number(timestamp: Column, first_as_of, step_seconds: int) -> Column:
    """Number of the first run at or after a time; run 0 is at ``first_as_of``."""
    return F.ceil((F.unix_micros(timestamp) - epoch_seconds(first_as_of) * 1_000_000) / F.lit(step_seconds * 1_000_000)).cast("int")


def run_time(run: Column, first_as_of, step_seconds: int) -> Column:
    return F.timestamp_seconds(F.lit(epoch_seconds(first_as_of)) + run.cast("long") * step_seconds)


def eligible_runs(candles: DataFrame, first_as_of, runs: int, step_seconds: int = params.PERIOD,
                  base: str = params.BASE, period: int = params.PERIOD) -> DataFrame:
    """The eligible markets at each of ``runs`` run times ``first_as_of + k * step``, with their indicators.

    One plan for all runs, without re-reading history per run:

    * indicators are computed once per row over the last runs' rows plus the 200 distinct rows
      before them (the most any frame reaches back), and run k uses its quote's newest row at or
      before its run time; a fresh market has that row in the last two run intervals;
    * the universe tests are sums and minima of per-run-interval aggregates, slid over the
      200 intervals of the lookback with a range window on the interval number.
    """
    first = epoch_seconds(first_as_of)
    last = first + (runs - 1) * step_seconds
    stale = params.MAX_STALENESS_SECONDS
    lookback = params.LOOKBACK_SECONDS
    if step_seconds <= 0 or lookback % step_seconds or stale % step_seconds:
        raise ValueError("the step must divide the lookback and the staleness bound")
    span = lookback // step_seconds

    def interval(ts_col):
        return run_number(ts_col, first, step_seconds)

    series = select_series(candles, base, period, last)
    lo = first - stale
    recent = series.filter(F.col("timestamp") > ts_lit(lo))
    before = ind.newest_rows(series.filter(F.col("timestamp") <= ts_lit(lo)), params.MA_LONG).drop("_r")
    rows = ind.series_indicators(
        recent.unionByName(before.select(*series.columns)),
        ind.SCREEN_MEANS, ind.SCREEN_NOTIONAL, ind.SCREEN_VOLATILITY,
    ).filter(F.col("timestamp") > ts_lit(lo))
    cols = ["timestamp", "average", *ind.SCREEN_MEANS, *ind.SCREEN_NOTIONAL, *ind.SCREEN_VOLATILITY]
    per_interval = rows.groupBy("quote", interval(F.col("timestamp")).alias("j")).agg(
        F.max_by(F.struct(*cols), F.col("timestamp")).alias("row")
    )
    lag_steps = stale // step_seconds
    candidates = (
        per_interval.withColumn("k", F.explode(F.sequence(F.col("j"), F.col("j") + lag_steps - 1)))
        .filter(F.col("k").between(0, runs - 1))
        .groupBy("quote", "k")
        .agg(F.max_by(F.col("row"), F.col("row.timestamp")).alias("row"))
        .select("quote", "k", "row.*")
    )

    window_rows = select_series(candles.filter(~is_excluded(F.col("quote"))), base, period, last,
                                last - first + lookback)
    stats = window_rows.groupBy("quote", interval(F.col("timestamp")).alias("j")).agg(
        F.count_distinct("timestamp").alias("n"), F.min("average").alias("m")
    )
    filler = stats.select("quote", (F.col("j") + 1).alias("j"), F.lit(0).cast("long").alias("n"),
                          F.lit(None).cast("float").alias("m"))
    dense = stats.unionByName(filler).groupBy("quote", "j").agg(F.sum("n").alias("n"), F.min("m").alias("m"))
    w = Window.partitionBy("quote").orderBy("j").rangeBetween(-(span - 1), 0)
    universe = (
        dense.select("quote", F.col("j").alias("k"), F.sum("n").over(w).alias("rows"), F.min("m").over(w).alias("min_average"))
        .filter(F.col("k").between(0, runs - 1))
        .filter((F.col("rows") > params.MA_LONG - params.COVERAGE_SLACK) & (F.col("min_average") > params.MIN_PRICE))
    )
    return candidates.join(universe, ["quote", "k"], "left_semi")


def trending_runs(candles: DataFrame, first_as_of, runs: int, step_seconds: int = params.PERIOD,
                  base: str = params.BASE, period: int = params.PERIOD) -> DataFrame:
    """The eligible markets that are in an uptrend at each run."""
    eligible = eligible_runs(candles, first_as_of, runs, step_seconds, base, period)
    return eligible.filter(trending(eligible))


def shortlist_history(candles: DataFrame, first_as_of, runs: int, step_seconds: int = params.PERIOD,
                      base: str = params.BASE, period: int = params.PERIOD) -> DataFrame:
    """The shortlist each of ``runs`` run times ``first_as_of + k * step`` would have produced."""
    return trending_runs(candles, first_as_of, runs, step_seconds, base, period).filter(safe()).select(
        run_time(F.col("k"), first_as_of, step_seconds).alias("as_of"),
        "quote",
        "average",
        (F.col("average").cast("double") * params.STOP_FACTOR).alias("target"),
        ratio(F.col("average"), F.col("ma_med")).alias("confidence"),
    )


def screen_turnover(candles: DataFrame, first_as_of, runs: int, step_seconds: int = params.PERIOD) -> DataFrame:
    """How stable the screen is: per run the size of its shortlist and the markets that entered and left it.

    The first run has nothing before it, so its changes are null.
    """
    listed = shortlist_history(candles, first_as_of, runs, step_seconds).groupBy("as_of").agg(
        F.sort_array(F.collect_set("quote")).alias("now"))
    nothing = F.array().cast("array<string>")
    every_run = candles.sparkSession.range(runs).select(run_time(F.col("id"), first_as_of, step_seconds).alias("as_of"))
    lists = every_run.join(listed, "as_of", "left").select("as_of", F.coalesce("now", nothing).alias("now"))
    following = lists.select((F.col("as_of") + F.make_dt_interval(secs=F.lit(step_seconds))).alias("as_of"), F.col("now").alias("before"))
    return lists.join(following, "as_of", "left").select(
        "as_of", F.size("now").cast("long").alias("size"), F.array_except("now", "before").alias("entered"),
        F.array_except("before", "now").alias("dropped"))
