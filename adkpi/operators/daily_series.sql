-- Daily spend, conversions and revenue as zero-filled doubles.
WITH d AS (SELECT date, sum(spend) AS s, sum(conversions) AS c FROM ads_spend_raw GROUP BY date)
SELECT
  date,
  coalesce(s, 0.0) AS spend,
  coalesce(CAST(c AS DOUBLE), 0.0) AS conversions,
  coalesce(CAST(c AS DOUBLE), 0.0) * 100 AS revenue
FROM d
ORDER BY date NULLS LAST
