-- Running spend and conversions of each campaign up to every day it ran.
WITH d AS (
  SELECT account, campaign, date, coalesce(sum(spend), 0) AS spend, CAST(coalesce(sum(conversions), 0) AS BIGINT) AS conversions
  FROM ads_spend_raw WHERE date IS NOT NULL GROUP BY account, campaign, date
),
r AS (
  SELECT *,
    sum(spend) OVER (PARTITION BY account, campaign ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spend_to_date,
    CAST(sum(conversions) OVER (PARTITION BY account, campaign ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS conversions_to_date
  FROM d
)
SELECT *, spend_to_date / NULLIF(CAST(conversions_to_date AS DOUBLE), 0) AS cac_to_date FROM r
