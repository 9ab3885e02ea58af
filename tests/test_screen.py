"""Screen jobs against DuckDB SQL over the same tables."""

import pytest

from candlewick.jobs import screen as js
from tests.oracle import assert_same, sql_for

KEYS = {
    "build_shortlist": ["quote"],
    "eligible_universe": ["quote"],
    "latest_indicators": ["quote"],
    "trend_filter": ["quote"],
    "risk_filter": ["quote"],
    "score_candidates": ["quote"],
    "universe_candles": None,
    "screen_diagnostics": ["quote"],
    "liquid_by_volume": ["quote"],
    "liquid_by_notional": ["quote"],
    "trend_ranking": ["quote"],
    "volume_shortlist": ["quote"],
    "moving_averages": ["quote", "timestamp"],
    "rolling_notional": ["quote", "timestamp"],
    "rolling_volatility": ["quote", "timestamp"],
    "trend_snapshot": None,
    "latest_moving_averages": ["quote"],
    "candle_history": ["timestamp"],
    "mid_notional": None,
    "traded_candles": None,
    "last_candle": ["base", "quote", "period"],
    "recent_candles": None,
    "exclude_leveraged": ["quote"],
    "exclude_stablecoins": ["quote"],
    "candle_gaps": ["base", "quote", "period", "range_start"],
    "shortlist_history": ["as_of", "quote"],
}


def test_chunked_windows_equal_one_partition(spark, sf_dir):
    """Cutting series into small chunks with a halo gives exactly the single-partition frames."""
    from candlewick import params
    from candlewick.jobs import defaults as d
    from candlewick.operators import indicators as ind
    from candlewick.operators.candles import select_series
    from candlewick.sources.tables import load

    from candlewick.operators.candles import distinct_keys

    # Repeated keys whose rows differ may resolve to either row; fix one choice so both plans see it.
    series = distinct_keys(select_series(load(spark, sf_dir, "candles"), params.BASE, params.PERIOD, d.RUN_TIME)).checkpoint()
    specs = dict(means=ind.SCREEN_MEANS, notional=ind.SCREEN_NOTIONAL, volatility=ind.SCREEN_VOLATILITY)
    cols = ["quote", "timestamp", "ma_short", "ma_med", "ma_long", "base_volume_med", "volatility_med"]
    whole = sorted(tuple(r) for r in ind.series_indicators(series, **specs).select(*cols).collect())
    chunked = sorted(tuple(r) for r in ind.series_indicators(series, chunk_rows=257, **specs).select(*cols).collect())
    assert len(whole) == len(chunked)
    for a, b in zip(whole, chunked):
        assert a[:2] == b[:2]
        assert all((x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(x)) for x, y in zip(a[2:], b[2:]))


def test_screen_by_other_thresholds(spark, sf_dir):
    """The same SQL with other numbers in it gives what the keywords give."""
    from candlewick.jobs import defaults as d
    from candlewick.operators import screen as sc
    from candlewick.sources.tables import load

    candles, sql = load(spark, sf_dir, "candles"), sql_for("build_shortlist")
    changes = {"> 6000": "> 1000", "< 0.02": "< 0.05", "0.995": "0.98", "5 PRECEDING": "3 PRECEDING", "30 PRECEDING": "12 PRECEDING"}
    for old, new in changes.items():
        assert old in sql
        sql = sql.replace(old, new)
    rows = sc.build_shortlist(candles, d.RUN_TIME, min_notional=1000, max_volatility=0.05, stop_loss=0.02, ma_short=3, ma_med=12)
    assert rows.count() and rows.exceptAll(js.build_shortlist(spark, sf_dir)).count()
    assert_same(rows, sql, sf_dir, ["quote"], rel=1e-5)
