-- Outcome of each closed trade.
SELECT id, base, quote, close::DOUBLE / open::DOUBLE AS ratio, CAST(floor((epoch_us(close_at) - epoch_us(open_at)) / 1000000) AS BIGINT) AS held_seconds
FROM trades WHERE close_at IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL
