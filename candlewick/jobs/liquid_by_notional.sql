-- Notional-liquid markets over the last day.
WITH d AS (SELECT DISTINCT ON (quote, timestamp) * FROM candles WHERE base = 'USDT' AND period = 900 AND timestamp <= TIMESTAMPTZ '2026-03-12 00:05:00+00' AND timestamp > TIMESTAMPTZ '2026-03-12 00:05:00+00' - INTERVAL 86400 SECOND ORDER BY quote, timestamp, high NULLS FIRST, low NULLS FIRST, open NULLS FIRST, close NULLS FIRST, average NULLS FIRST, volume NULLS FIRST) SELECT quote, sum(average::DOUBLE * volume::DOUBLE) AS notional_24h FROM d GROUP BY quote
HAVING sum(average::DOUBLE * volume::DOUBLE) > 3000 AND max(timestamp) > TIMESTAMPTZ '2026-03-12 00:05:00+00' - INTERVAL 1800 SECOND
