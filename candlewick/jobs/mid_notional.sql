-- Recent BTC candles of any base and period with their value at the mid price.
SELECT *, volume::DOUBLE * (high::DOUBLE + low::DOUBLE) / 2 AS usdt_volume FROM candles
WHERE quote = 'BTC' AND timestamp <= TIMESTAMPTZ '2026-03-12 00:05:00+00' AND timestamp > TIMESTAMPTZ '2026-03-12 00:05:00+00' - INTERVAL 9000 SECOND ORDER BY timestamp
