-- CAC and ROAS per business key of the daily fact table.
SELECT
  date, platform, account, campaign, country, device,
  sum(spend) AS spend,
  CAST(sum(conversions) AS BIGINT) AS conversions,
  CAST(sum(conversions) AS DOUBLE) * 100 AS revenue,
  sum(spend) / NULLIF(CAST(sum(conversions) AS DOUBLE), 0) AS cac,
  CAST(sum(conversions) AS DOUBLE) * 100 / NULLIF(sum(spend), 0) AS roas
FROM ads_spend_raw
GROUP BY date, platform, account, campaign, country, device
