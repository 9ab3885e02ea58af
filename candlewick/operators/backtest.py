"""Paper trading of the screen over stored candles: what would its shortlists have earned?

At every replayed run each market has a price, the average of its newest candle. An open position closes
when that price is below its stop; otherwise the stop trails the price and rises by the constant step. A
shortlisted market without a position is then bought. The rules depend on the run before, so each market
is one small group (two rows a run at most) and all threshold settings are walked through it together.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick import params
from candlewick.functions.numbers import ratio
from candlewick.functions.timeutil import epoch_seconds
from candlewick.operators.candles import select_series
from candlewick.operators.screen import eligible_runs, run_number, run_time, trending_runs

#: (min_notional, max_volatility, stop_loss)
Setting = tuple[float, float, float]
DEFAULTS: Setting = (params.MIN_NOTIONAL, params.MAX_VOLATILITY, params.STOP_LOSS)
#: Mean ratios closer than this count as equal.
SAME_MEAN = 1e-9
POSITIONS = "quote string, setting int, opened int, closed int, open float, close float"


def newest_prices(candles: DataFrame, first_as_of, runs: int, step_seconds: int, base: str, period: int) -> DataFrame:
    """``quote``, ``k`` and ``average`` of the newest candle of each run interval; run 0 takes all earlier ones too.

    Where rows repeat a candle key, the smallest by its values counts, as everywhere in the screen.
    """
    first = epoch_seconds(first_as_of)
    series = select_series(candles, base, period, first + (runs - 1) * step_seconds)
    newest_first = F.struct(-F.unix_micros("timestamp"), "high", "low", "open", "close", "average", "volume")
    k = F.greatest(F.lit(0), run_number(F.col("timestamp"), first, step_seconds))
    return series.groupBy("quote", k.alias("k")).agg(F.min_by(F.struct("average"), newest_first).alias("_newest")).select(
        "quote", "k", "_newest.average")


def trade_market(settings: list[Setting], runs: int):
    """A function that trades one market's runs by every setting; gives its positions (``POSITIONS``)."""
    min_notional, max_volatility, stop_loss = (np.array(v) for v in zip(*settings))
    factor = 1.0 - stop_loss

    def trade(pdf: pd.DataFrame) -> pd.DataFrame:
        k = pdf["k"].to_numpy()
        priced, listed = pdf["priced"].to_numpy(bool), pdf["candidate"].to_numpy(bool)
        newest = np.full(runs, -1)
        newest[k[priced]] = np.flatnonzero(priced)
        newest = newest[np.maximum.accumulate(np.where(newest >= 0, np.arange(runs), 0))]
        averages = pdf["average"].to_numpy(np.float64, na_value=np.nan)
        prices = np.where(newest >= 0, averages[newest], np.nan)
        notional, volatility = np.full(runs, np.nan), np.full(runs, np.nan)
        notional[k[listed]] = pdf["base_volume_med"].to_numpy(np.float64, na_value=np.nan)[listed]
        volatility[k[listed]] = pdf["volatility_med"].to_numpy(np.float64, na_value=np.nan)[listed]

        opened = np.full(len(settings), -1)
        bought, target = np.full(len(settings), np.nan), np.full(len(settings), np.nan)
        positions = []
        for run, price in enumerate(prices):
            closes = (opened >= 0) & (price < target)
            positions += [(s, opened[s], run, bought[s], price) for s in np.flatnonzero(closes)]
            opened[closes] = -1
            target = np.fmax(price * factor, target * params.RISE_FACTOR)
            opens = (opened < 0) & (notional[run] > min_notional) & (volatility[run] < max_volatility)
            opened[opens], bought[opens], target[opens] = run, price, price * factor[opens]
        positions += [(s, opened[s], None, bought[s], None) for s in np.flatnonzero(opened >= 0)]
        out = pd.DataFrame(positions, columns=["setting", "opened", "closed", "open", "close"])
        out.insert(0, "quote", pdf["quote"].iloc[0])
        return out.astype({"setting": "int32", "opened": "int32", "closed": "Int32", "open": "float32", "close": "float32"})

    return trade


def paper_positions(candles: DataFrame, settings: list[Setting], first_as_of, runs: int, step_seconds: int = params.PERIOD,
                    base: str = params.BASE, period: int = params.PERIOD) -> DataFrame:
    """Every position that any of the settings opens; ``setting`` is its place in the list, runs are numbers."""
    candidates = trending_runs(candles, first_as_of, runs, step_seconds, base, period).select(
        "quote", "k", "base_volume_med", "volatility_med", F.lit(True).alias("candidate"))
    prices = newest_prices(candles, first_as_of, runs, step_seconds, base, period).withColumn("priced", F.lit(True))
    markets = prices.join(candidates.select("quote").distinct(), "quote", "left_semi")
    events = markets.join(candidates, ["quote", "k"], "full").fillna(False, ["priced", "candidate"])
    return events.groupBy("quote").applyInPandas(trade_market(settings, runs), POSITIONS)


def screen_backtest(candles: DataFrame, first_as_of, runs: int, step_seconds: int = params.PERIOD, setting: Setting = DEFAULTS) -> DataFrame:
    """One row per position: when and at which price it was opened and closed, and what it returned."""
    at = lambda run: run_time(F.col(run), first_as_of, step_seconds)
    return paper_positions(candles, [setting], first_as_of, runs, step_seconds).select(
        "quote", at("opened").alias("opened_at"), at("closed").alias("closed_at"), "open", "close",
        ratio(F.col("close"), F.col("open")).alias("ratio"))


def threshold_sweep(candles: DataFrame, first_as_of, runs: int, min_notional: list[float], max_volatility: list[float],
                    stop_loss: list[float], step_seconds: int = params.PERIOD) -> DataFrame:
    """The backtest summed up for every combination of the thresholds; one that buys nothing has zeros."""
    settings = list(product(min_notional, max_volatility, stop_loss))
    earned = ratio(F.col("close"), F.col("open"))
    sums = paper_positions(candles, settings, first_as_of, runs, step_seconds).groupBy("setting").agg(
        F.count("*").alias("positions"), F.count("closed").alias("closed"), F.count_if(earned > 1).alias("won"),
        F.avg(earned).alias("mean_ratio"))
    grid = candles.sparkSession.createDataFrame(
        [(i, *s) for i, s in enumerate(settings)], "setting int, min_notional double, max_volatility double, stop_loss double")
    return grid.join(sums, "setting", "left").fillna(0, ["positions", "closed", "won"]).drop("setting")


def walk_forward(candles: DataFrame, first_as_of, runs: int, cuts: list[int], min_notional: list[float], max_volatility: list[float],
                 stop_loss: list[float], step_seconds: int = params.PERIOD) -> DataFrame:
    """Are tuned thresholds worth anything afterwards? One row per cut, a run number.

    The setting with the best mean ratio over the positions closed before the cut is chosen (means within ``SAME_MEAN``
    count as equal, the smaller thresholds win), and judged by the positions that it opens from the cut to the next one.
    Before any position has closed the defaults are chosen. All settings share one walk through the runs.
    """
    settings = sorted({*product(min_notional, max_volatility, stop_loss), DEFAULTS})
    default = settings.index(DEFAULTS)
    periods = list(zip(sorted(cuts), [*sorted(cuts)[1:], runs]))
    spark = candles.sparkSession
    grid = spark.createDataFrame(
        [(c, i, *s) for c, _ in periods for i, s in enumerate(settings)],
        "cut int, setting int, min_notional double, max_volatility double, stop_loss double")
    period = F.explode(F.array(*[F.struct(F.lit(c).alias("cut"), F.lit(n).alias("next")) for c, n in periods]))
    earned = ratio(F.col("close"), F.col("open"))
    later = (F.col("opened") >= F.col("cut")) & (F.col("opened") < F.col("next"))
    sums = paper_positions(candles, settings, first_as_of, runs, step_seconds).select("*", period.alias("_p")).select("*", "_p.*").groupBy(
        "cut", "setting").agg(
            F.avg(F.when(F.col("closed") < F.col("cut"), earned)).alias("past"), F.count_if(later).alias("positions"),
            F.count_if(later & F.col("closed").isNotNull()).alias("closed"), F.count_if(later & (earned > 1)).alias("won"),
            F.avg(F.when(later, earned)).alias("mean_ratio"))
    same_cut = Window.partitionBy("cut")
    best, is_default = F.max("past").over(same_cut), F.col("setting") == default
    eligible = F.coalesce(F.when(best.isNull(), is_default).otherwise(F.col("past") >= best - SAME_MEAN), F.lit(False))
    judged = grid.join(sums, ["cut", "setting"], "left").fillna(0, ["positions", "closed", "won"]).withColumns({
        "default_mean_ratio": F.max(F.when(is_default, F.col("mean_ratio"))).over(same_cut), "eligible": eligible})
    first = F.row_number().over(same_cut.orderBy("setting"))
    return judged.filter("eligible").withColumn("place", first).filter("place = 1").select(
        run_time(F.col("cut"), first_as_of, step_seconds).alias("cut"), "min_notional", "max_volatility", "stop_loss",
        "positions", "closed", "won", "mean_ratio", "default_mean_ratio")


def confidence_returns(candles: DataFrame, first_as_of, runs: int, hours: list[int], step_seconds: int = params.PERIOD,
                       base: str = params.BASE, period: int = params.PERIOD) -> DataFrame:
    """Does confidence predict anything? Mean later return of all eligible markets by tenth of confidence, 1 the highest.

    Markets are ranked within each run. A return compares the market's price some hours later with that of the run; there
    is none after the last run or without both prices.
    """
    scored = eligible_runs(candles, first_as_of, runs, step_seconds, base, period).select(
        "quote", "k", ratio(F.col("average"), F.col("ma_med")).alias("confidence")).filter(F.col("confidence").isNotNull())
    run = Window.partitionBy("k")
    rank = F.row_number().over(run.orderBy(F.desc("confidence"), "quote"))
    tenths = scored.select("quote", "k", (1 + F.floor(10 * (rank - 1) / F.count("*").over(run))).cast("int").alias("tenth"))

    newest = newest_prices(candles, first_as_of, runs, step_seconds, base, period)
    until = F.lead("k", 1, runs).over(Window.partitionBy("quote").orderBy("k")) - 1
    prices = newest.withColumn("until", until).select("quote", F.explode(F.sequence("k", "until")).alias("k"), F.col("average").alias("price"))
    later = F.explode(F.array(*[F.struct(F.lit(h).alias("hours"), (F.col("k") + h * 3600 // step_seconds).alias("k")) for h in hours]))
    returns = tenths.join(prices, ["quote", "k"]).select("quote", "tenth", F.col("price").alias("before"), later.alias("_l")).select(
        "quote", "tenth", "before", "_l.*").join(prices, ["quote", "k"])
    earned = ratio(F.col("price"), F.col("before"))
    sums = returns.groupBy("hours", "tenth").agg(F.count(earned).alias("returns"), F.avg(earned).alias("mean_return"))
    grid = candles.sparkSession.createDataFrame([(h, t) for h in hours for t in range(1, 11)], "hours int, tenth int")
    return grid.join(sums, ["hours", "tenth"], "left").fillna(0, ["returns"])
