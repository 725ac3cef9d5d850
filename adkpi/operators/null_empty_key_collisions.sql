-- Match keys spelled both with NULL and with '' in some dimension.
SELECT date,
  coalesce(platform, '') AS platform, coalesce(account, '') AS account, coalesce(campaign, '') AS campaign,
  coalesce(country, '') AS country, coalesce(device, '') AS device,
  count(DISTINCT {'p': platform, 'a': account, 'c': campaign, 'co': country, 'd': device}) AS spellings,
  count(*) AS rows
FROM ads_spend_raw WHERE date IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
HAVING count(DISTINCT {'p': platform, 'a': account, 'c': campaign, 'co': country, 'd': device}) >= 2
