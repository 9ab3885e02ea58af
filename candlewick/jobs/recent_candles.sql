-- Recent candles of the volume-check markets.
SELECT quote, timestamp, volume FROM candles WHERE base = 'USDT' AND period = 900 AND quote IN ('BTC', 'ETH', 'DOGE')
AND timestamp <= TIMESTAMPTZ '2026-03-12 00:05:00+00' AND timestamp > TIMESTAMPTZ '2026-03-12 00:05:00+00' - INTERVAL 7200 SECOND
