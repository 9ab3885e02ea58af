"""Default parameters of the screen, the ingest and the trading rules."""

BASE = "USDT"
PERIOD = 900  # seconds per candle
BACKFILL_CANDLES = 400  # candles fetched for a market with no stored history

# Trailing frames are "N preceding rows", so they hold N + 1 rows.
MA_SHORT = 5
MA_MED = 30
MA_LONG = 200
# The ad hoc trend reports use a 10-preceding short mean.
MA10 = 10

LOOKBACK_SECONDS = PERIOD * MA_LONG  # 180,000 s of history for the universe tests
MAX_STALENESS_SECONDS = 30 * 60  # the newest candle must be younger than this
MIN_PRICE = 1e-6  # floor on the lowest average in the lookback
COVERAGE_SLACK = 5  # a universe market needs more than MA_LONG - COVERAGE_SLACK rows
MIN_NOTIONAL = 6000.0  # floor on base_volume_med
MAX_VOLATILITY = 0.02  # ceiling on volatility_med
LIQUIDITY_FLOOR = 3000.0  # floor of the 24-hour liquidity screens
DAY_SECONDS = 86_400

STOP_LOSS = 0.005  # a stop sits this far below the price it trails: factor 0.995
START_ABOVE_TARGET = 0.015  # entry is refused when bid / target exceeds 1.015
CONSTANT_RISE = 0.0025  # each refresh run raises an active stop by at least this: factor 1.0025
MAX_SPREAD = 0.0025  # widest spread accepted for entry and for exit

HEARTBEAT_CHANNEL = 1010
EPSILON = 1e-10  # bids closer than this count as unchanged; sizes below it remove a level

STOP_FACTOR = 1.0 - STOP_LOSS
RISE_FACTOR = 1.0 + CONSTANT_RISE
ENTRY_CEILING = 1.0 + START_ABOVE_TARGET
