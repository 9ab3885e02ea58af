-- Notional-liquid markets in a 10/30/200 uptrend, ranked by average over ma30.
WITH d AS (SELECT DISTINCT ON (quote, timestamp) * FROM candles WHERE base = 'USDT' AND period = 900 AND timestamp <= TIMESTAMPTZ '2026-03-12 00:05:00+00' AND timestamp > TIMESTAMPTZ '2026-03-12 00:05:00+00' - INTERVAL 86400 SECOND ORDER BY quote, timestamp, high NULLS FIRST, low NULLS FIRST, open NULLS FIRST, close NULLS FIRST, average NULLS FIRST, volume NULLS FIRST), u AS (SELECT quote FROM d GROUP BY quote HAVING sum(average::DOUBLE * volume::DOUBLE) > 3000 AND max(timestamp) > TIMESTAMPTZ '2026-03-12 00:05:00+00' - INTERVAL 1800 SECOND),
s AS (SELECT DISTINCT ON (quote, timestamp) * FROM candles WHERE base = 'USDT' AND period = 900 AND timestamp <= TIMESTAMPTZ '2026-03-12 00:05:00+00' ORDER BY quote, timestamp, high NULLS FIRST, low NULLS FIRST, open NULLS FIRST, close NULLS FIRST, average NULLS FIRST, volume NULLS FIRST), w AS (SELECT quote, timestamp, average,
    avg(average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS ma10,
    avg(average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS ma30,
    avg(average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 200 PRECEDING AND CURRENT ROW) AS ma200,
    max(CASE WHEN low = 0 THEN NULL ELSE (high::DOUBLE - low::DOUBLE) / low::DOUBLE END) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS volatility,
    row_number() OVER (PARTITION BY quote ORDER BY timestamp DESC) AS rn
  FROM s)
SELECT quote, average, volatility, ma10, row_number() OVER (ORDER BY average::DOUBLE / ma30 DESC, quote) AS rank
FROM w WHERE rn = 1 AND quote IN (SELECT quote FROM u) AND average > ma10 AND ma10 > ma30 AND ma30 > ma200
