-- Every calendar day from the first to the last date; zeros on days without rows.
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM ads_spend_raw),
cal AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
        FROM b WHERE lo IS NOT NULL),
d AS (SELECT date, sum(spend) AS s, sum(conversions) AS c FROM ads_spend_raw WHERE date IS NOT NULL GROUP BY date)
SELECT cal.date, d.date IS NOT NULL AS has_rows,
  coalesce(d.s, 0.0) AS spend,
  coalesce(CAST(d.c AS DOUBLE), 0.0) AS conversions,
  coalesce(CAST(d.c AS DOUBLE), 0.0) * 100 AS revenue
FROM cal LEFT JOIN d USING (date)
