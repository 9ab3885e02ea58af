-- Newest row of the USDT_BTC 15-minute series with its trend check.
WITH s AS (SELECT DISTINCT ON (quote, timestamp) * FROM candles WHERE base = 'USDT' AND period = 900 AND quote = 'BTC' ORDER BY quote, timestamp, high NULLS FIRST, low NULLS FIRST, open NULLS FIRST, close NULLS FIRST, average NULLS FIRST, volume NULLS FIRST), w AS (SELECT quote, timestamp, average,
    avg(average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS ma10,
    avg(average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS ma30,
    avg(average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 200 PRECEDING AND CURRENT ROW) AS ma200,
    max(CASE WHEN low = 0 THEN NULL ELSE (high::DOUBLE - low::DOUBLE) / low::DOUBLE END) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS volatility,
    row_number() OVER (PARTITION BY quote ORDER BY timestamp DESC) AS rn
  FROM s)
SELECT timestamp, average::DOUBLE - ma10 AS diff, average, ma10, ma30, ma200, CASE WHEN ma10 + ma30 + ma200 IS NOT NULL THEN ma10 > ma30 AND ma30 > ma200 END AS trending FROM w WHERE rn = 1
