-- The smallest set of top-spending campaigns making up 80% of all spend.
WITH c AS (SELECT account, campaign, coalesce(sum(spend), 0) AS spend FROM ads_spend_raw GROUP BY account, campaign),
k AS (
  SELECT *,
    row_number() OVER o AS rank,
    sum(spend) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(spend) OVER () AS cum_share,
    sum(spend) OVER () AS total
  FROM c
  WINDOW o AS (ORDER BY spend DESC, account ASC NULLS FIRST, campaign ASC NULLS FIRST)
),
cut AS (SELECT min(rank) AS r FROM k WHERE cum_share >= 0.8 AND total > 0)
SELECT CAST(rank AS INTEGER) AS rank, account, campaign, spend, cum_share
FROM k, cut WHERE k.total > 0 AND k.rank <= cut.r
