-- Newest 10/30/200-preceding means per quote across all bases and periods.
WITH s AS (SELECT DISTINCT ON (base, quote, period, timestamp) * FROM candles ORDER BY base, quote, period, timestamp, high NULLS FIRST, low NULLS FIRST, open NULLS FIRST, close NULLS FIRST, average NULLS FIRST, volume NULLS FIRST),
w AS (SELECT base, quote, period, timestamp,
    avg(average::DOUBLE) OVER (PARTITION BY base, quote, period ORDER BY timestamp ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS ma10,
    avg(average::DOUBLE) OVER (PARTITION BY base, quote, period ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS ma30,
    avg(average::DOUBLE) OVER (PARTITION BY base, quote, period ORDER BY timestamp ROWS BETWEEN 200 PRECEDING AND CURRENT ROW) AS ma200
  FROM s)
SELECT quote, base, period, timestamp, ma10, ma30, ma200 FROM w
QUALIFY row_number() OVER (PARTITION BY quote ORDER BY timestamp DESC, base, period) = 1
