-- Per date: rows, rows loaded more than three days after their date, and their spend.
WITH x AS (
  SELECT date, spend, date_diff('day', date, CAST(timezone('UTC', load_date) AS DATE)) AS lag
  FROM ads_spend_raw WHERE date IS NOT NULL
)
SELECT date, count(*) AS rows,
  count(*) FILTER (WHERE lag > 3) AS late_rows,
  coalesce(sum(spend) FILTER (WHERE lag > 3), 0) AS late_spend,
  CAST(max(lag) AS INTEGER) AS max_lag
FROM x GROUP BY date
