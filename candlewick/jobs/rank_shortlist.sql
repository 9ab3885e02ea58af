-- Shortlist ranked by confidence, ties by quote.
SELECT quote, confidence, target, CAST(row_number() OVER (ORDER BY confidence DESC, quote) AS INTEGER) AS rank FROM shortlist
