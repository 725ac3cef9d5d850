WITH r AS (
  SELECT c.client, (m.requested_at AT TIME ZONE 'UTC')::date AS day, m."start" AS s, m."end" AS e,
    NOT coalesce(regexp_full_match(m."start", '\d{4}-\d{2}-\d{2}') AND try_cast(m."start" AS date) IS NOT NULL
      AND regexp_full_match(m."end", '\d{4}-\d{2}-\d{2}') AND try_cast(m."end" AS date) IS NOT NULL, false) AS bad
  FROM metric_requests m LEFT JOIN request_clients c USING (request_id)
)
SELECT client, day, count(*) AS requests, count(*) FILTER (bad) AS invalid_requests,
  count(*) - count(DISTINCT {'s': s, 'e': e}) AS repeated_requests
FROM r GROUP BY client, day
