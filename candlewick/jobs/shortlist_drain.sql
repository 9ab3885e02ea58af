-- Shortlist entries in the order they are read and removed.
SELECT quote, confidence, CAST(row_number() OVER (ORDER BY confidence DESC, quote) AS INTEGER) AS position FROM shortlist
