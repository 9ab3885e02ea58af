-- Trailing indicators for every distinct row of every USDT 15-minute series.
WITH s AS (SELECT DISTINCT ON (quote, timestamp) * FROM candles WHERE base = 'USDT' AND period = 900 AND timestamp <= TIMESTAMPTZ '2026-03-12 00:05:00+00' ORDER BY quote, timestamp, high NULLS FIRST, low NULLS FIRST, open NULLS FIRST, close NULLS FIRST, average NULLS FIRST, volume NULLS FIRST), w AS (SELECT quote, timestamp, average, volume,
    avg(average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma_short,
    avg(average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS ma_med,
    avg(average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 200 PRECEDING AND CURRENT ROW) AS ma_long,
    sum(volume::DOUBLE * average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS base_volume_med,
    max(CASE WHEN low = 0 THEN NULL ELSE (high::DOUBLE - low::DOUBLE) / low::DOUBLE END) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS volatility_med,
    row_number() OVER (PARTITION BY quote ORDER BY timestamp DESC) AS rn
  FROM s) SELECT quote, timestamp, ma_short, ma_med, ma_long FROM w
