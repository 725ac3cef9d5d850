-- Each day's spend, CAC and ROAS against the calendar day before.
WITH k AS (
  SELECT date, sum(spend) AS spend,
    sum(spend) / NULLIF(CAST(sum(conversions) AS DOUBLE), 0) AS cac,
    CAST(sum(conversions) AS DOUBLE) * 100 / NULLIF(sum(spend), 0) AS roas
  FROM ads_spend_raw WHERE date IS NOT NULL GROUP BY date
)
SELECT a.date,
  a.spend, p.spend AS prev_spend, (a.spend - p.spend) / NULLIF(abs(p.spend), 0) AS spend_change_pct,
  a.cac, p.cac AS prev_cac, (a.cac - p.cac) / NULLIF(abs(p.cac), 0) AS cac_change_pct,
  a.roas, p.roas AS prev_roas, (a.roas - p.roas) / NULLIF(abs(p.roas), 0) AS roas_change_pct
FROM k a LEFT JOIN k p ON p.date = a.date - 1
