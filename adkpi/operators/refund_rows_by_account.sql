-- Negative spend per account and month, with that month's gross spend.
WITH x AS (SELECT account, CAST(date_trunc('month', date) AS DATE) AS month_start, spend FROM ads_spend_raw WHERE date IS NOT NULL)
SELECT account, month_start,
  count(*) FILTER (WHERE spend < 0) AS refund_rows,
  sum(spend) FILTER (WHERE spend < 0) AS refund_total,
  coalesce(sum(spend) FILTER (WHERE spend > 0), 0) AS gross_spend
FROM x GROUP BY account, month_start
HAVING count(*) FILTER (WHERE spend < 0) > 0
