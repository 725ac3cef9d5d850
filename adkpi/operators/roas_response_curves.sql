-- Per campaign, a power curve of conversions on spend fitted to log daily points.
WITH d AS (
  SELECT account, campaign, date, sum(spend) AS s, sum(conversions) AS c
  FROM ads_spend_raw WHERE date IS NOT NULL GROUP BY account, campaign, date
),
p AS (SELECT account, campaign, ln(s) AS x, ln(CAST(c AS DOUBLE)) AS y FROM d WHERE s > 0 AND c > 0),
f AS (
  SELECT account, campaign, count(*) AS n, regr_slope(y, x) AS b1, regr_intercept(y, x) AS b0, regr_r2(y, x) AS r2,
    min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1
  FROM p GROUP BY account, campaign
)
SELECT account, campaign, CAST(n AS INTEGER) AS days, b1 AS elasticity, exp(b0) AS scale,
  CASE WHEN y0 < y1 THEN r2 END AS r2
FROM f WHERE n >= 10 AND x0 < x1
