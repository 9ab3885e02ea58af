-- Bars missing between neighbouring bars of each series, as ranges to fetch.
WITH bars AS (SELECT DISTINCT base, quote, period, timestamp FROM candles WHERE period > 0),
n AS (SELECT *, lead(timestamp) OVER (PARTITION BY base, quote, period ORDER BY timestamp) AS range_end FROM bars)
SELECT base, quote, period, timestamp + to_seconds(period) AS range_start, range_end,
  (epoch_us(range_end) - epoch_us(timestamp) - 1) // (period * 1000000::BIGINT) AS missing
FROM n WHERE range_end > timestamp + to_seconds(period)
