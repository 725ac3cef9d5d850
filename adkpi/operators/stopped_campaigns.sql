-- Campaigns that spent in the prior window but have no row in the last one.
WITH b AS (SELECT min(date) AS min_d, max(date) AS max_d FROM ads_spend_raw),
w AS (
  SELECT max_d AS l_end, greatest(max_d - 29, min_d) AS l_start,
         greatest(greatest(max_d - 29, min_d) - 30, min_d) AS p_start,
         greatest(max_d - 29, min_d) - 1 AS p_end
  FROM b
),
c AS (
  SELECT account, campaign,
    sum(CASE WHEN r.date BETWEEN w.p_start AND w.p_end THEN spend END) AS spend_p30,
    CAST(coalesce(sum(CASE WHEN r.date BETWEEN w.p_start AND w.p_end THEN conversions END), 0) AS BIGINT) AS conv_p30,
    count(*) FILTER (WHERE r.date BETWEEN w.l_start AND w.l_end) AS rows_l30,
    max(r.date) AS last_date
  FROM ads_spend_raw r, w WHERE r.date IS NOT NULL GROUP BY account, campaign
)
SELECT account, campaign, spend_p30, conv_p30, last_date FROM c WHERE spend_p30 > 0 AND rows_l30 = 0
