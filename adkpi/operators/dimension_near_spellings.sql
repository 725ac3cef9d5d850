WITH v AS (
  SELECT column_name, value, count(*) AS n
  FROM (SELECT platform, account, campaign, device FROM ads_spend_raw) UNPIVOT (value FOR column_name IN (platform, account, campaign, device))
  GROUP BY column_name, value
)
SELECT a.column_name, a.value, b.value AS near_value, a.n AS rows, b.n AS near_rows
FROM v a JOIN v b ON a.column_name = b.column_name AND a.value < b.value AND abs(length(a.value) - length(b.value)) <= 1
WHERE len(list_filter(range(1, greatest(length(a.value), length(b.value)) + 1), lambda i:
  left(a.value, (i - 1)::bigint) = left(b.value, (i - 1)::bigint) AND (
    (length(a.value) = length(b.value) AND substr(a.value, i + 1) = substr(b.value, i + 1))
    OR (length(a.value) > length(b.value) AND substr(a.value, i + 1) = substr(b.value, i))
    OR (length(a.value) < length(b.value) AND substr(a.value, i) = substr(b.value, i + 1))))) > 0
