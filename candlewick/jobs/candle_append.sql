-- The candle store after one append.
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
                         WHEN rid IN (SELECT rid FROM bad_field) THEN 'field' END AS reason FROM p), dec AS (SELECT c.base, c.quote, c.period, to_timestamp(CAST(left(e->>'date', length(e->>'date') - 3) AS BIGINT)) AS timestamp,
    CAST(e->>'high' AS FLOAT) AS high, CAST(e->>'low' AS FLOAT) AS low, CAST(e->>'open' AS FLOAT) AS open, CAST(e->>'close' AS FLOAT) AS close,
    CAST(e->>'weightedAverage' AS FLOAT) AS average, CAST(e->>'volume' AS FLOAT) AS volume, c.fetched_at, el.pos
  FROM cls c JOIN el USING (rid) WHERE c.reason IS NULL AND e->>'date' <> '0'), fw AS (SELECT base, quote, period, timestamp, high, low, open, close, average, volume FROM dec
  QUALIFY row_number() OVER (PARTITION BY base, quote, period, timestamp ORDER BY fetched_at, pos) = 1),
new AS (SELECT * FROM fw WHERE (base, quote, period, timestamp) NOT IN (SELECT (base, quote, period, timestamp) FROM candles))
SELECT * FROM candles UNION ALL SELECT * FROM new
