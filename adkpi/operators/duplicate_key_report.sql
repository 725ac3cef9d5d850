-- Match keys (NULL read as '') holding two or more stored rows.
SELECT date,
  coalesce(platform, '') AS platform, coalesce(account, '') AS account, coalesce(campaign, '') AS campaign,
  coalesce(country, '') AS country, coalesce(device, '') AS device,
  count(*) AS rows,
  count(DISTINCT load_date) AS loads,
  count(DISTINCT {'p': platform, 'a': account, 'c': campaign, 'co': country, 'd': device}) AS spellings,
  sum(spend) AS spend
FROM ads_spend_raw WHERE date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
HAVING count(*) >= 2
