-- The 20 campaigns with the highest CAC in the last window among those with ten or more conversions.
WITH b AS (SELECT min(date) AS min_d, max(date) AS max_d FROM ads_spend_raw),
w AS (SELECT greatest(max_d - 29, min_d) AS l_start, max_d AS l_end FROM b),
c AS (
  SELECT account, campaign, coalesce(sum(spend), 0) AS spend, CAST(coalesce(sum(conversions), 0) AS BIGINT) AS conversions
  FROM ads_spend_raw r, w WHERE r.date BETWEEN w.l_start AND w.l_end GROUP BY account, campaign
),
q AS (SELECT *, spend / CAST(conversions AS DOUBLE) AS cac FROM c WHERE conversions >= 10),
k AS (SELECT *, row_number() OVER (ORDER BY cac DESC, account ASC NULLS FIRST, campaign ASC NULLS FIRST) AS rank FROM q)
SELECT CAST(rank AS INTEGER) AS rank, account, campaign, spend, conversions, cac FROM k WHERE rank <= 20
