-- Production shortlist: universe, trend and risk filters, scores at the run time.
WITH l AS (WITH s AS (SELECT DISTINCT ON (quote, timestamp) * FROM candles WHERE base = 'USDT' AND period = 900 AND timestamp <= TIMESTAMPTZ '2026-03-12 00:05:00+00' ORDER BY quote, timestamp, high NULLS FIRST, low NULLS FIRST, open NULLS FIRST, close NULLS FIRST, average NULLS FIRST, volume NULLS FIRST), u AS (SELECT quote, max(timestamp) AS last_timestamp, min(average) AS min_average, count(DISTINCT timestamp) AS rows FROM candles WHERE base = 'USDT' AND period = 900 AND timestamp <= TIMESTAMPTZ '2026-03-12 00:05:00+00' AND timestamp > TIMESTAMPTZ '2026-03-12 00:05:00+00' - INTERVAL 180000 SECOND AND NOT (quote LIKE '%BULL' OR quote LIKE '%BEAR') AND quote NOT IN ('BUSD','DAI','GUSD','PAX','TUSD','USDC','USDD','USDH','USDJ','USDP','USDT') GROUP BY quote HAVING max(timestamp) > TIMESTAMPTZ '2026-03-12 00:05:00+00' - INTERVAL 1800 SECOND AND min(average) > 1e-6 AND count(DISTINCT timestamp) > 195), w AS (SELECT quote, timestamp, average, volume,
    avg(average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma_short,
    avg(average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS ma_med,
    avg(average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 200 PRECEDING AND CURRENT ROW) AS ma_long,
    sum(volume::DOUBLE * average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS base_volume_med,
    max(CASE WHEN low = 0 THEN NULL ELSE (high::DOUBLE - low::DOUBLE) / low::DOUBLE END) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS volatility_med,
    row_number() OVER (PARTITION BY quote ORDER BY timestamp DESC) AS rn
  FROM s)
SELECT quote, timestamp, average, volume, ma_short, ma_med, ma_long, base_volume_med, volatility_med
FROM w WHERE rn = 1 AND quote IN (SELECT quote FROM u))
SELECT quote, TIMESTAMPTZ '2026-03-12 00:05:00+00' AS timestamp, average, average::DOUBLE * 0.995 AS target, average::DOUBLE / ma_med AS confidence
FROM l WHERE average > ma_short AND ma_short > ma_med AND ma_med > ma_long AND base_volume_med > 6000 AND volatility_med < 0.02
