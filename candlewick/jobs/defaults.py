"""Run parameters of the named jobs.

``RUN_TIME`` stands in for the wall clock: every job is a function of its inputs and this time, so a
rerun gives the same answer. A scheduler passes its own run time to the operators.
"""

RUN_TIME = "2026-03-12T00:05:00+00:00"
HISTORY_FIRST_RUN = "2026-03-11T00:05:00+00:00"  # first run time of the replayed day
HISTORY_RUNS = 97  # one run every 15 minutes for a day, both ends included
REPORT_QUOTE = "BTC"  # the market of the single-series reports
VOLUME_CHECK_QUOTES = ["BTC", "ETH", "DOGE"]
VOLUME_CHECK_LOOKBACK = 7200
MID_NOTIONAL_LOOKBACK = 9000
CYCLE_RUN_ID = "cycle-1773273900"
# Thresholds compared by the sweep: half, once and twice the screen's own.
SWEEP_MIN_NOTIONAL = [3000.0, 6000.0, 12000.0]
SWEEP_MAX_VOLATILITY = [0.01, 0.02, 0.04]
SWEEP_STOP_LOSS = [0.0025, 0.005, 0.01]
WALK_CUTS = [24, 48, 72]  # runs at which thresholds are chosen anew: every six hours
RETURN_HOURS = [1, 4, 12]
# The profit curve follows the feed window, one point for each refresh run.
FEED_FIRST_RUN = "2026-03-11T12:05:00+00:00"
FEED_RUNS = 145
FEED_STEP_SECONDS = 300
ORDER_VALUE = 1000.0  # units of the pricing currency that each trade buys for
