-- Last and prior 30-day windows anchored on the latest date, clamped to the first.
WITH b AS (SELECT min(date) AS min_d, max(date) AS max_d FROM ads_spend_raw),
w AS (SELECT max_d, min_d, greatest(max_d - 29, min_d) AS l30_start FROM b)
SELECT
  max_d, min_d, l30_start, max_d AS l30_end,
  greatest(l30_start - 30, min_d) AS p30_start,
  l30_start - 1 AS p30_end
FROM w
