WITH today AS (SELECT max(date) AS d FROM ads_spend_raw),
spent AS (
  SELECT account, campaign, date_trunc('month', date)::date AS month_start, date, coalesce(sum(spend), 0) AS spend
  FROM ads_spend_raw, today WHERE date <= d GROUP BY ALL
),
running AS (
  SELECT *, round(sum(spend) OVER (PARTITION BY account, campaign, month_start ORDER BY date), 2) AS so_far FROM spent
),
months AS (
  SELECT account, campaign, month_start, round(sum(spend), 2) AS spend FROM spent GROUP BY ALL
),
budgets AS (
  SELECT account, campaign, date_trunc('month', month)::date AS month_start, round(sum(amount), 2) AS budget
  FROM campaign_budgets, today WHERE date_trunc('month', month) <= d GROUP BY ALL
),
paced AS (
  SELECT coalesce(m.account, b.account) AS account, coalesce(m.campaign, b.campaign) AS campaign,
    coalesce(m.month_start, b.month_start) AS month_start, budget, coalesce(m.spend, 0) AS spend_to_date
  FROM months m FULL JOIN budgets b
    ON m.account = b.account AND m.campaign = b.campaign AND m.month_start = b.month_start
),
projected AS (
  SELECT p.*, spend_to_date * day(last_day(month_start)) / least(day(last_day(month_start)), d - month_start + 1) AS projected_spend
  FROM paced p, today
)
SELECT account, campaign, month_start, budget, spend_to_date, projected_spend,
  CASE WHEN budget IS NULL THEN 'no budget' WHEN projected_spend > 1.1 * budget THEN 'over'
       WHEN projected_spend < 0.9 * budget THEN 'under' ELSE 'on track' END AS status,
  (SELECT min(r.date) FROM running r WHERE r.account IS NOT DISTINCT FROM p.account
     AND r.campaign IS NOT DISTINCT FROM p.campaign AND r.month_start = p.month_start AND r.so_far > p.budget) AS exhausted_on
FROM projected p
