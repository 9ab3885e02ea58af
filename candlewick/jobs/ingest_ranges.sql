-- Range still to fetch per listed USDT market.
WITH lk AS (SELECT fetched_at, unnest(json_keys(body::JSON)) AS k FROM listing_payloads WHERE json_valid(body)),
ls AS (SELECT string_split(k, '_')[2] AS quote, max(fetched_at) AS last_seen FROM lk
       WHERE strpos(k, '_') > 0 AND string_split(k, '_')[1] = 'USDT' GROUP BY 1),
lastc AS (SELECT quote, max(timestamp) AS t FROM candles WHERE base = 'USDT' AND period = 900 AND timestamp <= TIMESTAMPTZ '2026-03-12 00:05:00+00' GROUP BY quote)
SELECT ls.quote, coalesce(lastc.t + INTERVAL 900 SECOND, TIMESTAMPTZ '2026-03-12 00:05:00+00' - INTERVAL 360000 SECOND) AS range_start, TIMESTAMPTZ '2026-03-12 00:05:00+00' AS range_end
FROM ls LEFT JOIN lastc USING (quote)
