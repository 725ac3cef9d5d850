-- Last 30 days against the prior 30 under the SQL rules: one row.
WITH b AS (SELECT min(date) AS min_d, max(date) AS max_d FROM ads_spend_raw),
w AS (
  SELECT max_d AS l_end, greatest(max_d - 29, min_d) AS l_start,
         greatest(greatest(max_d - 29, min_d) - 30, min_d) AS p_start,
         greatest(max_d - 29, min_d) - 1 AS p_end
  FROM b
),
s AS (
  SELECT
    sum(CASE WHEN r.date BETWEEN w.l_start AND w.l_end THEN r.spend END) AS sl,
    sum(CASE WHEN r.date BETWEEN w.l_start AND w.l_end THEN r.conversions END) AS cl,
    sum(CASE WHEN r.date BETWEEN w.p_start AND w.p_end THEN r.spend END) AS sp,
    sum(CASE WHEN r.date BETWEEN w.p_start AND w.p_end THEN r.conversions END) AS cp
  FROM ads_spend_raw r, w
),
t AS (
  SELECT sl, sp,
    coalesce(sl, 0) AS spend_l30, CAST(coalesce(cl, 0) AS BIGINT) AS conv_l30,
    CAST(coalesce(cl, 0) AS DOUBLE) * 100 AS rev_l30,
    coalesce(sp, 0) AS spend_p30, CAST(coalesce(cp, 0) AS BIGINT) AS conv_p30,
    CAST(coalesce(cp, 0) AS DOUBLE) * 100 AS rev_p30
  FROM s
),
k AS (
  SELECT *,
    CASE WHEN conv_l30 = 0 THEN NULL ELSE sl / conv_l30 END AS cac_l30,
    CASE WHEN spend_l30 = 0 THEN NULL ELSE rev_l30 / sl END AS roas_l30,
    CASE WHEN conv_p30 = 0 THEN NULL ELSE sp / conv_p30 END AS cac_p30,
    CASE WHEN spend_p30 = 0 THEN NULL ELSE rev_p30 / sp END AS roas_p30
  FROM t
)
SELECT
  spend_l30, conv_l30, rev_l30, spend_p30, conv_p30, rev_p30,
  cac_l30, roas_l30, cac_p30, roas_p30,
  (cac_l30 - cac_p30) / NULLIF(abs(cac_p30), 0) AS cac_delta_pct,
  (roas_l30 - roas_p30) / NULLIF(abs(roas_p30), 0) AS roas_delta_pct
FROM k
