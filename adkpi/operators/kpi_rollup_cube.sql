-- KPIs for every subset of platform, country and device, with a roll-up level mask.
SELECT platform, country, device,
  CAST(grouping(platform, country, device) AS INTEGER) AS level,
  sum(spend) AS spend,
  CAST(sum(conversions) AS BIGINT) AS conversions,
  CAST(sum(conversions) AS DOUBLE) * 100 AS revenue,
  sum(spend) / NULLIF(CAST(sum(conversions) AS DOUBLE), 0) AS cac,
  CAST(sum(conversions) AS DOUBLE) * 100 / NULLIF(sum(spend), 0) AS roas
FROM ads_spend_raw
GROUP BY CUBE (platform, country, device)
