-- Current rows of the trades that the change log names, walked change by change per id.
WITH RECURSIVE ch AS (
  SELECT DISTINCT ON (id, version) id, version, lower(trim(op)) AS op, base, quote, open_at, close_at, updated_at, open_average, target, open, close, highest_bid FROM trade_changes
  WHERE lower(trim(op)) IN ('insert', 'update', 'delete')),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY version) AS n FROM ch),
ids AS (SELECT id FROM trades UNION SELECT id FROM ch),
walk(id, n, present, base, quote, open_at, close_at, updated_at, open_average, target, open, close, highest_bid) AS (
  SELECT ids.id, 0, t.id IS NOT NULL, t.base, t.quote, t.open_at, t.close_at, t.updated_at, t.open_average, t.target, t.open, t.close, t.highest_bid FROM ids LEFT JOIN trades t USING (id)
  UNION ALL
  SELECT w.id, w.n + 1,
    CASE r.op WHEN 'delete' THEN false WHEN 'insert' THEN true ELSE w.present END,
    CASE WHEN r.op = 'insert' OR (r.op = 'update' AND w.present) THEN r.base WHEN r.op = 'delete' THEN NULL ELSE w.base END,
    CASE WHEN r.op = 'insert' OR (r.op = 'update' AND w.present) THEN r.quote WHEN r.op = 'delete' THEN NULL ELSE w.quote END,
    CASE WHEN r.op = 'insert' OR (r.op = 'update' AND w.present) THEN r.open_at WHEN r.op = 'delete' THEN NULL ELSE w.open_at END,
    CASE WHEN r.op = 'insert' OR (r.op = 'update' AND w.present) THEN r.close_at WHEN r.op = 'delete' THEN NULL ELSE w.close_at END,
    CASE WHEN r.op = 'insert' OR (r.op = 'update' AND w.present) THEN r.updated_at WHEN r.op = 'delete' THEN NULL ELSE w.updated_at END,
    CASE WHEN r.op = 'insert' OR (r.op = 'update' AND w.present) THEN r.open_average WHEN r.op = 'delete' THEN NULL ELSE w.open_average END,
    CASE WHEN r.op = 'insert' OR (r.op = 'update' AND w.present) THEN r.target WHEN r.op = 'delete' THEN NULL ELSE w.target END,
    CASE WHEN r.op = 'insert' OR (r.op = 'update' AND w.present) THEN r.open WHEN r.op = 'delete' THEN NULL ELSE w.open END,
    CASE WHEN r.op = 'insert' OR (r.op = 'update' AND w.present) THEN r.close WHEN r.op = 'delete' THEN NULL ELSE w.close END,
    CASE WHEN r.op = 'insert' OR (r.op = 'update' AND w.present) THEN r.highest_bid WHEN r.op = 'delete' THEN NULL ELSE w.highest_bid END
  FROM walk w JOIN r ON r.id = w.id AND r.n = w.n + 1)
SELECT id, base, quote, open_at, close_at, updated_at, open_average, target, open, close, highest_bid FROM (SELECT * FROM walk QUALIFY n = max(n) OVER (PARTITION BY id)) WHERE present AND id IN (SELECT id FROM trade_changes)
