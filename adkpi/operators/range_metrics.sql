-- KPIs over 2025-07-01 to 2025-07-30, always one row.
SELECT
  sum(spend) AS spend,
  CAST(sum(conversions) AS BIGINT) AS conversions,
  CAST(sum(conversions) AS DOUBLE) * 100 AS revenue,
  sum(spend) / NULLIF(CAST(sum(conversions) AS DOUBLE), 0) AS cac,
  CAST(sum(conversions) AS DOUBLE) * 100 / NULLIF(sum(spend), 0) AS roas
FROM ads_spend_raw
WHERE date BETWEEN DATE '2025-07-01' AND DATE '2025-07-30'
