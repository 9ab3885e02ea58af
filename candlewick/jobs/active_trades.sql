-- Pending or open USDT trades.
SELECT * FROM trades WHERE base = 'USDT' AND close_at IS NULL
