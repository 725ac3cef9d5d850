-- What each source file and load time contributed to the stored table.
SELECT source_file_name, load_date,
  count(*) AS rows,
  count(*) FILTER (WHERE date IS NULL) AS undated_rows,
  min(date) AS first_date, max(date) AS last_date,
  sum(spend) AS spend,
  CAST(sum(conversions) AS BIGINT) AS conversions
FROM ads_spend_raw GROUP BY source_file_name, load_date
