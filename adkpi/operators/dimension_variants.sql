-- Dimension values equal after trimming and lower-casing but spelled differently.
WITH u AS (
  UNPIVOT (SELECT platform, account, campaign, country, device FROM ads_spend_raw)
  ON platform, account, campaign, country, device INTO NAME column_name VALUE value
),
n AS (SELECT column_name, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS normalized, value FROM u WHERE value IS NOT NULL)
SELECT column_name, normalized, list_sort(list(DISTINCT value)) AS variants, count(*) AS rows
FROM n GROUP BY column_name, normalized
HAVING count(DISTINCT value) >= 2
