-- The production shortlist replayed at every 15-minute run time of the last day, by brute force.
WITH runs AS (SELECT TIMESTAMPTZ '2026-03-11 00:05:00+00' + to_seconds(k * 900) AS as_of FROM range(97) t(k)),
s AS (SELECT DISTINCT ON (quote, timestamp) * FROM candles WHERE base = 'USDT' AND period = 900 ORDER BY quote, timestamp, high NULLS FIRST, low NULLS FIRST, open NULLS FIRST, close NULLS FIRST, average NULLS FIRST, volume NULLS FIRST),
sr AS (SELECT r.as_of, s.* FROM runs r JOIN s ON s.timestamp <= r.as_of),
u AS (SELECT as_of, quote FROM sr WHERE timestamp > as_of - INTERVAL 180000 SECOND AND NOT (quote LIKE '%BULL' OR quote LIKE '%BEAR') AND quote NOT IN ('BUSD','DAI','GUSD','PAX','TUSD','USDC','USDD','USDH','USDJ','USDP','USDT') GROUP BY as_of, quote
      HAVING max(timestamp) > as_of - INTERVAL 1800 SECOND AND min(average) > 1e-6 AND count(DISTINCT timestamp) > 195),
w AS (SELECT as_of, quote, timestamp, average,
    avg(average::DOUBLE) OVER (PARTITION BY as_of, quote ORDER BY timestamp ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma_short,
    avg(average::DOUBLE) OVER (PARTITION BY as_of, quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS ma_med,
    avg(average::DOUBLE) OVER (PARTITION BY as_of, quote ORDER BY timestamp ROWS BETWEEN 200 PRECEDING AND CURRENT ROW) AS ma_long,
    sum(volume::DOUBLE * average::DOUBLE) OVER (PARTITION BY as_of, quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS base_volume_med,
    max(CASE WHEN low = 0 THEN NULL ELSE (high::DOUBLE - low::DOUBLE) / low::DOUBLE END) OVER (PARTITION BY as_of, quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS volatility_med,
    row_number() OVER (PARTITION BY as_of, quote ORDER BY timestamp DESC) AS rn
  FROM sr WHERE (as_of, quote) IN (SELECT (as_of, quote) FROM u))
SELECT as_of, quote, average, average::DOUBLE * 0.995 AS target, average::DOUBLE / ma_med AS confidence
FROM w WHERE rn = 1 AND average > ma_short AND ma_short > ma_med AND ma_med > ma_long AND base_volume_med > 6000 AND volatility_med < 0.02
