-- Runs of calendar days without stored rows between the first and last date.
WITH d AS (SELECT DISTINCT date FROM ads_spend_raw WHERE date IS NOT NULL),
n AS (SELECT date, lead(date) OVER (ORDER BY date) AS nxt FROM d)
SELECT date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(date_diff('day', date, nxt) - 1 AS INTEGER) AS missing_days
FROM n WHERE date_diff('day', date, nxt) > 1
