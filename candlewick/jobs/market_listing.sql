-- Assets the listing offers against USDT, with the latest page naming each.
WITH lk AS (SELECT fetched_at, unnest(json_keys(body::JSON)) AS k FROM listing_payloads WHERE json_valid(body)),
ls AS (SELECT string_split(k, '_')[2] AS quote, max(fetched_at) AS last_seen FROM lk
       WHERE strpos(k, '_') > 0 AND string_split(k, '_')[1] = 'USDT' GROUP BY 1) SELECT quote, last_seen FROM ls
