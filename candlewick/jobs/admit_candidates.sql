-- Shortlist entries whose market has no active USDT trade.
SELECT * FROM shortlist s WHERE NOT EXISTS (SELECT 1 FROM trades t WHERE t.base = 'USDT' AND t.quote = s.quote AND t.close_at IS NULL)
