-- SQL-rule comparison of 2025-09-01..2025-09-30 (a) against 2025-08-01..2025-08-31 (b).
WITH s AS (
  SELECT
    sum(CASE WHEN date BETWEEN DATE '2025-09-01' AND DATE '2025-09-30' THEN spend END) AS sa,
    sum(CASE WHEN date BETWEEN DATE '2025-09-01' AND DATE '2025-09-30' THEN conversions END) AS ca,
    sum(CASE WHEN date BETWEEN DATE '2025-08-01' AND DATE '2025-08-31' THEN spend END) AS sb,
    sum(CASE WHEN date BETWEEN DATE '2025-08-01' AND DATE '2025-08-31' THEN conversions END) AS cb
  FROM ads_spend_raw
),
t AS (
  SELECT sa, sb,
    coalesce(sa, 0) AS spend_a, CAST(coalesce(ca, 0) AS BIGINT) AS conv_a, CAST(coalesce(ca, 0) AS DOUBLE) * 100 AS rev_a,
    coalesce(sb, 0) AS spend_b, CAST(coalesce(cb, 0) AS BIGINT) AS conv_b, CAST(coalesce(cb, 0) AS DOUBLE) * 100 AS rev_b
  FROM s
),
k AS (
  SELECT *,
    CASE WHEN conv_a = 0 THEN NULL ELSE sa / conv_a END AS cac_a,
    CASE WHEN spend_a = 0 THEN NULL ELSE rev_a / sa END AS roas_a,
    CASE WHEN conv_b = 0 THEN NULL ELSE sb / conv_b END AS cac_b,
    CASE WHEN spend_b = 0 THEN NULL ELSE rev_b / sb END AS roas_b
  FROM t
)
SELECT spend_a, conv_a, rev_a, spend_b, conv_b, rev_b, cac_a, roas_a, cac_b, roas_b,
  (cac_a - cac_b) / NULLIF(abs(cac_b), 0) AS cac_delta_pct,
  (roas_a - roas_b) / NULLIF(abs(roas_b), 0) AS roas_delta_pct
FROM k
