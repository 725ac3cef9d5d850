-- Undated stored rows grouped by their exact dimensions.
SELECT platform, account, campaign, country, device,
  count(*) AS rows, count(DISTINCT load_date) AS loads,
  sum(spend) AS spend, CAST(sum(conversions) AS BIGINT) AS conversions,
  min(load_date) AS first_load, max(load_date) AS last_load
FROM ads_spend_raw WHERE date IS NULL
GROUP BY platform, account, campaign, country, device
