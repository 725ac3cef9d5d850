WITH usual AS (
  SELECT account, campaign, quantile_cont(spend, 0.5) AS typical_spend
  FROM ads_spend_raw WHERE spend > 0 GROUP BY account, campaign HAVING count(*) >= 10
)
SELECT r.date, r.platform, r.account, r.campaign, r.country, r.device, r.spend, r.load_date, r.source_file_name, u.typical_spend,
  r.spend / u.typical_spend AS factor
FROM ads_spend_raw r JOIN usual u ON r.account IS NOT DISTINCT FROM u.account AND r.campaign IS NOT DISTINCT FROM u.campaign
WHERE abs(r.spend) > 20 * u.typical_spend
