-- Rule-by-rule explanation of the screen for every market seen in the lookback.
WITH s AS (SELECT DISTINCT ON (quote, timestamp) * FROM candles WHERE base = 'USDT' AND period = 900 AND timestamp <= TIMESTAMPTZ '2026-03-12 00:05:00+00' ORDER BY quote, timestamp, high NULLS FIRST, low NULLS FIRST, open NULLS FIRST, close NULLS FIRST, average NULLS FIRST, volume NULLS FIRST),
st AS (SELECT quote, max(timestamp) AS last_timestamp, min(average) AS min_average, count(DISTINCT timestamp) AS rows
       FROM s WHERE timestamp > TIMESTAMPTZ '2026-03-12 00:05:00+00' - INTERVAL 180000 SECOND GROUP BY quote),
w AS (SELECT quote, timestamp, average, volume,
    avg(average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma_short,
    avg(average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS ma_med,
    avg(average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 200 PRECEDING AND CURRENT ROW) AS ma_long,
    sum(volume::DOUBLE * average::DOUBLE) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS base_volume_med,
    max(CASE WHEN low = 0 THEN NULL ELSE (high::DOUBLE - low::DOUBLE) / low::DOUBLE END) OVER (PARTITION BY quote ORDER BY timestamp ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS volatility_med,
    row_number() OVER (PARTITION BY quote ORDER BY timestamp DESC) AS rn
  FROM s),
f AS (SELECT st.quote, NOT (NOT (st.quote LIKE '%BULL' OR st.quote LIKE '%BEAR') AND st.quote NOT IN ('BUSD','DAI','GUSD','PAX','TUSD','USDC','USDD','USDH','USDJ','USDP','USDT')) AS excluded,
        coalesce(last_timestamp > TIMESTAMPTZ '2026-03-12 00:05:00+00' - INTERVAL 1800 SECOND, false) AS fresh,
        coalesce(min_average > 1e-6, false) AS priced, rows > 195 AS covered,
        w.average, ma_short, ma_med, ma_long, base_volume_med, volatility_med
      FROM st LEFT JOIN w ON w.quote = st.quote AND w.rn = 1),
g AS (SELECT *, excluded = false AND fresh AND priced AND covered AS inu FROM f)
SELECT quote, excluded, fresh, priced, covered,
  CASE WHEN inu THEN coalesce(average > ma_short AND ma_short > ma_med AND ma_med > ma_long, false) END AS trending,
  CASE WHEN inu THEN coalesce(base_volume_med > 6000 AND volatility_med < 0.02, false) END AS safe,
  coalesce(inu AND average > ma_short AND ma_short > ma_med AND ma_med > ma_long AND base_volume_med > 6000 AND volatility_med < 0.02, false) AS shortlisted
FROM g
