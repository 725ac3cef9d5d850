-- Trailing 30-day KPIs under the SQL rules and their change against the window 30 days earlier.
WITH d AS (SELECT DISTINCT date FROM ads_spend_raw WHERE date IS NOT NULL),
now_w AS (
  SELECT d.date, sum(r.spend) AS s, sum(r.conversions) AS c
  FROM d LEFT JOIN ads_spend_raw r ON r.date BETWEEN d.date - 29 AND d.date GROUP BY d.date
),
then_w AS (
  SELECT d.date, sum(r.spend) AS s, sum(r.conversions) AS c
  FROM d LEFT JOIN ads_spend_raw r ON r.date BETWEEN d.date - 59 AND d.date - 30 GROUP BY d.date
),
k AS (
  SELECT n.date,
    coalesce(n.s, 0) AS spend, CAST(coalesce(n.c, 0) AS BIGINT) AS conversions,
    CAST(coalesce(n.c, 0) AS DOUBLE) * 100 AS revenue,
    CASE WHEN coalesce(n.c, 0) = 0 THEN NULL ELSE n.s / CAST(n.c AS DOUBLE) END AS cac,
    CASE WHEN coalesce(n.s, 0) = 0 THEN NULL ELSE CAST(coalesce(n.c, 0) AS DOUBLE) * 100 / n.s END AS roas,
    CASE WHEN coalesce(t.c, 0) = 0 THEN NULL ELSE t.s / CAST(t.c AS DOUBLE) END AS cac_then,
    CASE WHEN coalesce(t.s, 0) = 0 THEN NULL ELSE CAST(coalesce(t.c, 0) AS DOUBLE) * 100 / t.s END AS roas_then
  FROM now_w n JOIN then_w t USING (date)
)
SELECT date, spend, conversions, revenue, cac, roas,
  (cac - cac_then) / NULLIF(abs(cac_then), 0) AS cac_change_pct,
  (roas - roas_then) / NULLIF(abs(roas_then), 0) AS roas_change_pct
FROM k
