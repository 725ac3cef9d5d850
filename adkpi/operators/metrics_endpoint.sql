-- Every metric request answered over the stored table; invalid dates flagged.
WITH r AS (
  SELECT request_id, start, "end",
    CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start, '%Y-%m-%d') AS DATE) END AS sd,
    CASE WHEN regexp_full_match("end", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime("end", '%Y-%m-%d') AS DATE) END AS ed
  FROM metric_requests
),
a AS (
  SELECT r.request_id, sum(x.spend) AS s, sum(x.conversions) AS c
  FROM r LEFT JOIN ads_spend_raw x ON x.date BETWEEN r.sd AND r.ed
  GROUP BY r.request_id
)
SELECT
  r.request_id, r.start, r."end",
  CASE WHEN ok THEN coalesce(a.s, 0) END AS spend,
  CASE WHEN ok THEN CAST(coalesce(a.c, 0) AS BIGINT) END AS conversions,
  CASE WHEN ok THEN CAST(coalesce(a.c, 0) AS DOUBLE) * 100 END AS revenue,
  CASE WHEN ok THEN a.s / NULLIF(CAST(coalesce(a.c, 0) AS DOUBLE), 0) END AS cac,
  CASE WHEN ok THEN CAST(coalesce(a.c, 0) AS DOUBLE) * 100 / NULLIF(a.s, 0) END AS roas,
  CASE WHEN NOT ok THEN 'invalid date' END AS error
FROM (SELECT *, sd IS NOT NULL AND ed IS NOT NULL AS ok FROM r) r
JOIN a USING (request_id)
