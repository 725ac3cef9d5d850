WITH r AS (
  SELECT request_id, try_cast("start" AS date) AS s, try_cast("end" AS date) AS e
  FROM metric_requests
  WHERE regexp_full_match("start", '\d{4}-\d{2}-\d{2}') AND regexp_full_match("end", '\d{4}-\d{2}-\d{2}')
), t AS (
  SELECT request_id, platform, CAST(coalesce(sum(CAST(spend AS decimal(18, 2))), 0) AS double) AS spend, count(spend) AS known,
    coalesce(sum(conversions), 0)::bigint AS conversions
  FROM r JOIN ads_spend_raw a ON a.date BETWEEN r.s AND r.e
  GROUP BY request_id, platform
)
SELECT request_id, platform, spend, conversions, conversions * 100.0::double AS revenue,
  CASE WHEN known > 0 AND conversions <> 0 THEN spend / conversions END AS cac,
  CASE WHEN spend <> 0 THEN conversions * 100.0::double / spend END AS roas
FROM t
