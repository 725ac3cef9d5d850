-- First and last date, active days and totals per campaign.
SELECT account, campaign,
  min(date) AS first_date, max(date) AS last_date,
  CAST(count(DISTINCT date) AS INTEGER) AS active_days,
  coalesce(sum(spend), 0) AS spend,
  CAST(coalesce(sum(conversions), 0) AS BIGINT) AS conversions,
  coalesce(sum(spend), 0) / NULLIF(CAST(coalesce(sum(conversions), 0) AS DOUBLE), 0) AS cac,
  CAST(coalesce(sum(conversions), 0) AS DOUBLE) * 100 / NULLIF(coalesce(sum(spend), 0), 0) AS roas
FROM ads_spend_raw WHERE date IS NOT NULL
GROUP BY account, campaign
