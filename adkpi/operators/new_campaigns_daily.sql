-- Per day: campaigns running, campaigns running for the first time, and their spend.
WITH c AS (SELECT date, account, campaign, sum(spend) AS spend FROM ads_spend_raw WHERE date IS NOT NULL GROUP BY date, account, campaign),
f AS (SELECT *, date = min(date) OVER (PARTITION BY account, campaign) AS is_new FROM c)
SELECT date,
  count(*) AS active_campaigns,
  count(*) FILTER (WHERE is_new) AS new_campaigns,
  coalesce(sum(spend) FILTER (WHERE is_new), 0) AS new_spend
FROM f GROUP BY date
