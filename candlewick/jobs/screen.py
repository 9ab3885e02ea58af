"""Screening jobs over the stored candle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick import params
from candlewick.jobs import defaults as d
from candlewick.operators import backtest as bt
from candlewick.operators import candles as oc
from candlewick.operators import indicators as ind
from candlewick.operators import screen as sc
from candlewick.sources.tables import load


def _candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "candles")


def build_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which USDT 15-minute markets are trending now, how strongly, and where the stop sits."""
    return sc.build_shortlist(_candles(spark, data_dir), d.RUN_TIME)


def eligible_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.eligible_universe(_candles(spark, data_dir), d.RUN_TIME)


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.latest_indicators(_candles(spark, data_dir), d.RUN_TIME)


def trend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.trend_filter(latest_indicators(spark, data_dir))


def risk_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.risk_filter(latest_indicators(spark, data_dir))


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.score_candidates(latest_indicators(spark, data_dir), d.RUN_TIME)


def universe_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    candles = _candles(spark, data_dir)
    universe = sc.eligible_universe(candles, d.RUN_TIME)
    return oc.universe_candles(candles, universe, params.BASE, params.PERIOD, d.RUN_TIME)


def screen_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.screen_diagnostics(_candles(spark, data_dir), d.RUN_TIME)


def liquid_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.liquid_by_volume(_candles(spark, data_dir), d.RUN_TIME)


def liquid_by_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.liquid_by_notional(_candles(spark, data_dir), d.RUN_TIME)


def trend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.trend_ranking(_candles(spark, data_dir), d.RUN_TIME)


def volume_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.volume_shortlist(_candles(spark, data_dir), d.RUN_TIME)


def shortlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.shortlist_history(_candles(spark, data_dir), d.HISTORY_FIRST_RUN, d.HISTORY_RUNS)


def screen_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.screen_turnover(_candles(spark, data_dir), d.HISTORY_FIRST_RUN, d.HISTORY_RUNS)


def screen_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the shortlists of the replayed day would have earned."""
    return bt.screen_backtest(_candles(spark, data_dir), d.HISTORY_FIRST_RUN, d.HISTORY_RUNS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.threshold_sweep(_candles(spark, data_dir), d.HISTORY_FIRST_RUN, d.HISTORY_RUNS, d.SWEEP_MIN_NOTIONAL,
                              d.SWEEP_MAX_VOLATILITY, d.SWEEP_STOP_LOSS)


def walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the thresholds that did best so far earned in the six hours after."""
    return bt.walk_forward(_candles(spark, data_dir), d.HISTORY_FIRST_RUN, d.HISTORY_RUNS, d.WALK_CUTS, d.SWEEP_MIN_NOTIONAL,
                           d.SWEEP_MAX_VOLATILITY, d.SWEEP_STOP_LOSS)


def confidence_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.confidence_returns(_candles(spark, data_dir), d.HISTORY_FIRST_RUN, d.HISTORY_RUNS, d.RETURN_HOURS)


def exclude_leveraged(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.exclude_leveraged(_candles(spark, data_dir).select("quote").distinct())


def exclude_stablecoins(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.exclude_stablecoins(_candles(spark, data_dir).select("quote").distinct())


def _usdt_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.select_series(_candles(spark, data_dir), params.BASE, params.PERIOD, d.RUN_TIME)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.moving_averages(_usdt_series(spark, data_dir))


def rolling_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.rolling_notional(_usdt_series(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.rolling_volatility(_usdt_series(spark, data_dir))


def trend_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    series = oc.select_series(_candles(spark, data_dir), params.BASE, params.PERIOD, quotes=[d.REPORT_QUOTE])
    return ind.trend_snapshot(series)


def latest_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.latest_moving_averages(_candles(spark, data_dir))


def recent_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.recent_candles(_candles(spark, data_dir), params.BASE, params.PERIOD, d.VOLUME_CHECK_QUOTES,
                             d.VOLUME_CHECK_LOOKBACK, d.RUN_TIME)


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.candle_gaps(_candles(spark, data_dir))


def last_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.last_candle(_candles(spark, data_dir))


def candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.candle_history(_candles(spark, data_dir), params.BASE, d.REPORT_QUOTE, params.PERIOD)


def mid_notional(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.mid_notional(_candles(spark, data_dir), d.REPORT_QUOTE, d.MID_NOTIONAL_LOOKBACK, d.RUN_TIME)


def traded_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.traded_candles(_candles(spark, data_dir), load(spark, data_dir, "trades"), params.BASE, params.PERIOD)
