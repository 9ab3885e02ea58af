-- The shortlist after adding the hand-picked entries.
WITH e(quote, average, target, confidence) AS (VALUES ('BTC', 20629.39, 20629.39, 1.0), ('HANDPICK', 0.5, 0.5, 1.0))
SELECT * FROM shortlist WHERE quote NOT IN (SELECT quote FROM e)
UNION ALL SELECT quote, TIMESTAMPTZ '2026-03-12 00:05:00+00', CAST(average AS FLOAT), CAST(target AS FLOAT), CAST(confidence AS FLOAT) FROM e
