-- KPIs per calendar month, ratios of the month's sums.
WITH x AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, date, spend, conversions
           FROM ads_spend_raw WHERE date IS NOT NULL)
SELECT month_start,
  CAST(count(DISTINCT date) AS INTEGER) AS days,
  sum(spend) AS spend,
  CAST(sum(conversions) AS BIGINT) AS conversions,
  CAST(sum(conversions) AS DOUBLE) * 100 AS revenue,
  sum(spend) / NULLIF(CAST(sum(conversions) AS DOUBLE), 0) AS cac,
  CAST(sum(conversions) AS DOUBLE) * 100 / NULLIF(sum(spend), 0) AS roas
FROM x GROUP BY month_start
