-- The 20 campaigns with the most spend in the last 30-day window.
WITH b AS (SELECT min(date) AS min_d, max(date) AS max_d FROM ads_spend_raw),
w AS (SELECT greatest(max_d - 29, min_d) AS l_start, max_d AS l_end FROM b),
c AS (
  SELECT account, campaign, coalesce(sum(spend), 0) AS spend, CAST(coalesce(sum(conversions), 0) AS BIGINT) AS conversions
  FROM ads_spend_raw r, w WHERE r.date BETWEEN w.l_start AND w.l_end GROUP BY account, campaign
),
k AS (SELECT *, row_number() OVER (ORDER BY spend DESC, account ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, account, campaign, spend, conversions,
  CAST(conversions AS DOUBLE) * 100 AS revenue,
  spend / NULLIF(CAST(conversions AS DOUBLE), 0) AS cac,
  CAST(conversions AS DOUBLE) * 100 / NULLIF(spend, 0) AS roas
FROM k WHERE rank <= 20
