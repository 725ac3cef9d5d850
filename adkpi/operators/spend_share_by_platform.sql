-- Each platform's share of the day's spend.
WITH p AS (SELECT date, platform, sum(spend) AS spend FROM ads_spend_raw WHERE date IS NOT NULL GROUP BY date, platform),
d AS (SELECT *, sum(spend) OVER (PARTITION BY date) AS day_spend FROM p)
SELECT date, platform, spend, day_spend, spend / NULLIF(day_spend, 0) AS share FROM d
