-- The comparison as a report: NULL totals read as 0, positive denominators, ratios rounded.
WITH b AS (SELECT min(date) AS min_d, max(date) AS max_d FROM ads_spend_raw),
w AS (
  SELECT max_d, max_d AS l_end, greatest(max_d - 29, min_d) AS l_start,
         greatest(greatest(max_d - 29, min_d) - 30, min_d) AS p_start,
         greatest(max_d - 29, min_d) - 1 AS p_end
  FROM b
),
s AS (
  SELECT
    coalesce(sum(CASE WHEN r.date BETWEEN w.l_start AND w.l_end THEN r.spend END), 0) AS sl,
    CAST(coalesce(sum(CASE WHEN r.date BETWEEN w.l_start AND w.l_end THEN r.conversions END), 0) AS DOUBLE) AS cl,
    coalesce(sum(CASE WHEN r.date BETWEEN w.p_start AND w.p_end THEN r.spend END), 0) AS sp,
    CAST(coalesce(sum(CASE WHEN r.date BETWEEN w.p_start AND w.p_end THEN r.conversions END), 0) AS DOUBLE) AS cp
  FROM ads_spend_raw r, w
),
k AS (
  SELECT w.l_start, w.l_end, w.p_start, w.p_end, w.max_d, s.*,
    CASE WHEN cl > 0 THEN sl / cl END AS cac_l,
    CASE WHEN sl > 0 THEN cl * 100 / sl END AS roas_l,
    CASE WHEN cp > 0 THEN sp / cp END AS cac_p,
    CASE WHEN sp > 0 THEN cp * 100 / sp END AS roas_p
  FROM w, s
)
SELECT
  l_start AS l30_start, l_end AS l30_end, p_start AS p30_start, p_end AS p30_end,
  sl AS spend_l30, cl AS conv_l30, cl * 100 AS rev_l30,
  sp AS spend_p30, cp AS conv_p30, cp * 100 AS rev_p30,
  round_even(cac_l, 6) AS cac_l30, round_even(roas_l, 6) AS roas_l30,
  round_even(cac_p, 6) AS cac_p30, round_even(roas_p, 6) AS roas_p30,
  round_even((cac_l - cac_p) / NULLIF(abs(cac_p), 0), 6) AS cac_delta_pct,
  round_even((roas_l - roas_p) / NULLIF(abs(roas_p), 0), 6) AS roas_delta_pct
FROM k
WHERE max_d IS NOT NULL
