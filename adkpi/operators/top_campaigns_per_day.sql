-- The three campaigns with the most spend on every date.
WITH c AS (
  SELECT date, account, campaign, coalesce(sum(spend), 0) AS spend, CAST(coalesce(sum(conversions), 0) AS BIGINT) AS conversions
  FROM ads_spend_raw WHERE date IS NOT NULL GROUP BY date, account, campaign
),
k AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY spend DESC, account ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rank FROM c)
SELECT date, CAST(rank AS INTEGER) AS rank, account, campaign, spend, conversions FROM k WHERE rank <= 3
