-- Stored rows occurring more than once with all twelve columns equal.
SELECT date, platform, account, campaign, country, device, spend, clicks, impressions, conversions,
  load_date, source_file_name, count(*) AS copies
FROM ads_spend_raw
GROUP BY ALL
HAVING count(*) >= 2
