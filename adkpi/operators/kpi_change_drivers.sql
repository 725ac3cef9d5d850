-- The 30-day comparison recomputed without the rows of each dimension value, spend summed exactly in cents.
WITH b AS (SELECT min(date) AS min_d, max(date) AS max_d FROM ads_spend_raw),
w AS (
  SELECT max_d AS l_end, greatest(max_d - 29, min_d) AS l_start,
         greatest(greatest(max_d - 29, min_d) - 30, min_d) AS p_start,
         greatest(max_d - 29, min_d) - 1 AS p_end
  FROM b
),
r AS (
  SELECT r.*, date BETWEEN l_start AND l_end AS is_last, CAST(spend AS DECIMAL(18, 2)) AS cents
  FROM ads_spend_raw r, w
  WHERE date BETWEEN l_start AND l_end OR date BETWEEN p_start AND p_end
),
parts AS (
  SELECT 'platform' AS dimension, platform AS value, is_last, cents, conversions FROM r
  UNION ALL SELECT 'account', account, is_last, cents, conversions FROM r
  UNION ALL SELECT 'campaign', campaign, is_last, cents, conversions FROM r
  UNION ALL SELECT 'country', country, is_last, cents, conversions FROM r
  UNION ALL SELECT 'device', device, is_last, cents, conversions FROM r
),
cells AS (
  SELECT dimension, value,
    sum(cents) FILTER (is_last) AS sl, sum(conversions) FILTER (is_last) AS cl,
    sum(cents) FILTER (NOT is_last) AS sp, sum(conversions) FILTER (NOT is_last) AS cp
  FROM parts GROUP BY ALL
),
sets AS (
  SELECT v.dimension, v.value, false AS everything, sum(o.sl) AS sl, sum(o.cl) AS cl, sum(o.sp) AS sp, sum(o.cp) AS cp
  FROM cells v LEFT JOIN cells o ON o.dimension = v.dimension AND o.value IS DISTINCT FROM v.value
  GROUP BY v.dimension, v.value
  UNION ALL
  SELECT NULL, NULL, true, sum(sl), sum(cl), sum(sp), sum(cp) FROM cells WHERE dimension = 'platform'
),
k AS (
  SELECT dimension, value, everything,
    CAST(sl AS DOUBLE) / nullif(cl, 0) AS cac_l, 100.0 * coalesce(cl, 0) / nullif(CAST(sl AS DOUBLE), 0) AS roas_l,
    CAST(sp AS DOUBLE) / nullif(cp, 0) AS cac_p, 100.0 * coalesce(cp, 0) / nullif(CAST(sp AS DOUBLE), 0) AS roas_p
  FROM sets
),
d AS (
  SELECT dimension, value, everything,
    (cac_l - cac_p) / nullif(abs(cac_p), 0) AS cac_delta, (roas_l - roas_p) / nullif(abs(roas_p), 0) AS roas_delta
  FROM k
)
SELECT c.dimension, c.value,
  CAST(coalesce(c.sl, 0) AS DOUBLE) AS spend_l30, CAST(coalesce(c.cl, 0) AS BIGINT) AS conv_l30,
  CAST(coalesce(c.sp, 0) AS DOUBLE) AS spend_p30, CAST(coalesce(c.cp, 0) AS BIGINT) AS conv_p30,
  a.cac_delta AS cac_delta_pct, a.roas_delta AS roas_delta_pct,
  d.cac_delta AS cac_delta_without, d.roas_delta AS roas_delta_without
FROM cells c
JOIN d ON NOT d.everything AND d.dimension = c.dimension AND d.value IS NOT DISTINCT FROM c.value
JOIN d a ON a.everything
