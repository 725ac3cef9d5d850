-- The four measures summed per business key, NULL and '' kept apart.
SELECT
  date, platform, account, campaign, country, device,
  sum(spend) AS spend,
  CAST(sum(clicks) AS BIGINT) AS clicks,
  CAST(sum(impressions) AS BIGINT) AS impressions,
  CAST(sum(conversions) AS BIGINT) AS conversions,
  CAST(sum(conversions) AS DOUBLE) * 100 AS revenue
FROM ads_spend_raw
GROUP BY date, platform, account, campaign, country, device
