-- Eligible universe: fresh, priced, covered markets that are neither leveraged nor stablecoins.
SELECT quote, max(timestamp) AS last_timestamp, min(average) AS min_average, count(DISTINCT timestamp) AS rows FROM candles WHERE base = 'USDT' AND period = 900 AND timestamp <= TIMESTAMPTZ '2026-03-12 00:05:00+00' AND timestamp > TIMESTAMPTZ '2026-03-12 00:05:00+00' - INTERVAL 180000 SECOND AND NOT (quote LIKE '%BULL' OR quote LIKE '%BEAR') AND quote NOT IN ('BUSD','DAI','GUSD','PAX','TUSD','USDC','USDD','USDH','USDJ','USDP','USDT') GROUP BY quote HAVING max(timestamp) > TIMESTAMPTZ '2026-03-12 00:05:00+00' - INTERVAL 1800 SECOND AND min(average) > 1e-6 AND count(DISTINCT timestamp) > 195
