-- Each valid request paired with every daily KPI row inside its range.
WITH r AS (
  SELECT request_id,
    CASE WHEN regexp_full_match(start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start, '%Y-%m-%d') AS DATE) END AS sd,
    CASE WHEN regexp_full_match("end", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime("end", '%Y-%m-%d') AS DATE) END AS ed
  FROM metric_requests
),
d AS (
  SELECT date, sum(spend) AS spend, CAST(sum(conversions) AS BIGINT) AS conversions
  FROM ads_spend_raw WHERE date IS NOT NULL GROUP BY date
)
SELECT r.request_id, d.date, d.spend, d.conversions
FROM r JOIN d ON d.date BETWEEN r.sd AND r.ed
WHERE r.sd IS NOT NULL AND r.ed IS NOT NULL
