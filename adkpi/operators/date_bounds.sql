-- Earliest and latest business date.
SELECT min(date) AS min_d, max(date) AS max_d FROM ads_spend_raw
