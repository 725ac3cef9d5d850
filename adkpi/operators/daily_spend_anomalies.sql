-- Days whose spend departs from the 28 days before by more than three standard deviations.
WITH d AS (SELECT date, sum(spend) AS spend FROM ads_spend_raw WHERE date IS NOT NULL GROUP BY date HAVING sum(spend) IS NOT NULL),
b AS (
  SELECT a.date, a.spend, count(p.spend) AS n, avg(p.spend) AS m, stddev_pop(p.spend) AS sd
  FROM d a JOIN d p ON p.date BETWEEN a.date - 28 AND a.date - 1
  GROUP BY a.date, a.spend
)
SELECT date, spend, CAST(n AS INTEGER) AS baseline_days, m AS baseline_mean, sd AS baseline_sd, (spend - m) / sd AS z
FROM b WHERE n >= 14 AND sd > 0 AND abs((spend - m) / sd) > 3
