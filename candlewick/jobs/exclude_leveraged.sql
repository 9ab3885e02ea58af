-- Distinct symbols that are not leveraged tokens.
SELECT DISTINCT quote FROM candles WHERE NOT (quote LIKE '%BULL' OR quote LIKE '%BEAR')
