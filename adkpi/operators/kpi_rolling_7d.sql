-- Trailing seven calendar days ending at each date with rows.
WITH d AS (SELECT DISTINCT date FROM ads_spend_raw WHERE date IS NOT NULL)
SELECT d.date,
  sum(r.spend) AS spend,
  CAST(sum(r.conversions) AS BIGINT) AS conversions,
  CAST(sum(r.conversions) AS DOUBLE) * 100 AS revenue,
  sum(r.spend) / NULLIF(CAST(sum(r.conversions) AS DOUBLE), 0) AS cac,
  CAST(sum(r.conversions) AS DOUBLE) * 100 / NULLIF(sum(r.spend), 0) AS roas
FROM d JOIN ads_spend_raw r ON r.date BETWEEN d.date - 6 AND d.date
GROUP BY d.date
