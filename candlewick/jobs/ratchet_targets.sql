-- Every trade, with active USDT stops ratcheted once from the newest candle average.
WITH latest AS (SELECT DISTINCT ON (quote) quote, average AS a FROM candles
  WHERE base = 'USDT' AND period = 900 AND timestamp <= TIMESTAMPTZ '2026-03-12 00:05:00+00'
  ORDER BY quote, timestamp DESC, high NULLS FIRST, low NULLS FIRST, open NULLS FIRST, close NULLS FIRST, average NULLS FIRST, volume NULLS FIRST)
SELECT t.id, t.base, t.quote, t.open_at, t.close_at, t.updated_at, t.open_average,
  CASE WHEN t.base = 'USDT' AND t.close_at IS NULL AND l.quote IS NOT NULL
       THEN CAST(greatest(l.a::DOUBLE * 0.995, t.target::DOUBLE * 1.0025) AS FLOAT) ELSE t.target END AS target,
  t.open, t.close, t.highest_bid
FROM trades t LEFT JOIN latest l ON l.quote = t.quote
