-- Row and column counts of the three stored tables.
SELECT 'candles' AS name, count(*) AS rows, 10 AS columns FROM candles
UNION ALL SELECT 'trades', count(*), 11 FROM trades
UNION ALL SELECT 'shortlist', count(*), 5 FROM shortlist
