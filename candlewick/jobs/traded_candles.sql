-- USDT 15-minute candles of every traded market.
SELECT * FROM candles WHERE base = 'USDT' AND period = 900 AND quote IN (SELECT quote FROM trades)
