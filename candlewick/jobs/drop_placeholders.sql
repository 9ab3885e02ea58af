-- Real and placeholder element counts per accepted chart payload.
WITH p AS (SELECT row_number() OVER () AS rid, * FROM chart_payloads),
arr AS (SELECT rid FROM p WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'),
el AS (SELECT rid, generate_subscripts(from_json(body::JSON, '["json"]'), 1) AS pos, unnest(from_json(body::JSON, '["json"]')) AS e FROM p WHERE rid IN (SELECT rid FROM arr)),
bad_body AS (SELECT DISTINCT rid FROM el WHERE json_type(e) <> 'OBJECT'),
bad_field AS (SELECT DISTINCT rid FROM el WHERE json_type(e) = 'OBJECT' AND NOT coalesce(
    list_bool_and([json_type(e, '$."' || k || '"') = 'VARCHAR' FOR k IN json_keys(e)])
    AND list_has_all(json_keys(e), ['date','high','low','open','close','volume','quoteVolume','weightedAverage'])
    AND regexp_full_match(e->>'date', '0|[0-9]{4,}')
    AND list_bool_and([regexp_full_match(e->>f, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(e->>f AS DOUBLE))
                       FOR f IN ['high','low','open','close','volume','quoteVolume','weightedAverage']]), false)),
cls AS (SELECT p.*, CASE WHEN status <> 200 THEN 'status'
                         WHEN rid NOT IN (SELECT rid FROM arr) OR rid IN (SELECT rid FROM bad_body) THEN 'body'
                         WHEN rid IN (SELECT rid FROM bad_field) THEN 'field' END AS reason FROM p)
SELECT base, quote, period, fetched_at,
  CAST((SELECT count(*) FROM el WHERE el.rid = cls.rid AND el.e->>'date' <> '0') AS INTEGER) AS candles,
  CAST((SELECT count(*) FROM el WHERE el.rid = cls.rid AND el.e->>'date' = '0') AS INTEGER) AS placeholders
FROM cls WHERE reason IS NULL
