-- Questions asking to compare CAC and ROAS over the last 30 days get the summary.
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
  SELECT w.*,
    CASE WHEN cl > 0 THEN sl / cl END AS cac_l,
    CASE WHEN sl > 0 THEN cl * 100 / sl END AS roas_l,
    CASE WHEN cp > 0 THEN sp / cp END AS cac_p,
    CASE WHEN sp > 0 THEN cp * 100 / sp END AS roas_p
  FROM w, s
),
summary AS (
  SELECT
    CASE WHEN max_d IS NOT NULL THEN {'last_30d': {'start': strftime(l_start, '%Y-%m-%d'), 'end': strftime(l_end, '%Y-%m-%d')},
                                      'prior_30d': {'start': strftime(p_start, '%Y-%m-%d'), 'end': strftime(p_end, '%Y-%m-%d')}} END AS ranges,
    CASE WHEN max_d IS NOT NULL THEN {'CAC': cac_l, 'ROAS': roas_l} END AS last_30d,
    CASE WHEN max_d IS NOT NULL THEN {'CAC': cac_p, 'ROAS': roas_p} END AS prior_30d,
    CASE WHEN max_d IS NOT NULL THEN {'CAC': (cac_l - cac_p) / NULLIF(abs(cac_p), 0), 'ROAS': (roas_l - roas_p) / NULLIF(abs(roas_p), 0)} END AS delta_pct,
    CASE WHEN max_d IS NULL THEN 'no dated rows in ads_spend_raw' END AS error
  FROM k
),
q AS (
  SELECT question_id, question,
    coalesce(contains(lower(trim(question)), 'compare cac and roas') AND contains(lower(trim(question)), 'last 30'), false) AS m
  FROM questions
)
SELECT q.question_id, q.question,
  CASE WHEN m THEN s.ranges END AS ranges,
  CASE WHEN m THEN s.last_30d END AS last_30d,
  CASE WHEN m THEN s.prior_30d END AS prior_30d,
  CASE WHEN m THEN s.delta_pct END AS delta_pct,
  CASE WHEN m THEN s.error END AS error,
  CASE WHEN NOT m THEN 'no mapping found' END AS info
FROM q, summary s
