-- Incremental-fetch cursor per series.
SELECT base, quote, period, max(timestamp) AS last_timestamp, count(DISTINCT timestamp) AS rows FROM candles GROUP BY base, quote, period
