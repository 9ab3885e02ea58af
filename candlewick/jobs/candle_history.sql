-- The USDT_BTC 15-minute series numbered from its oldest bar.
SELECT timestamp, average, volume, row_number() OVER (ORDER BY timestamp)::INTEGER AS position
FROM (SELECT DISTINCT ON (timestamp) * FROM candles WHERE base = 'USDT' AND period = 900 AND quote = 'BTC' ORDER BY timestamp, high NULLS FIRST, low NULLS FIRST, open NULLS FIRST, close NULLS FIRST, average NULLS FIRST, volume NULLS FIRST)
