-- Daily spend with one column per ad platform and the rest in other.
WITH p AS (
  SELECT date,
    coalesce(sum(spend) FILTER (WHERE platform = 'search'), 0) AS search,
    coalesce(sum(spend) FILTER (WHERE platform = 'social'), 0) AS social,
    coalesce(sum(spend) FILTER (WHERE platform = 'video'), 0) AS video,
    coalesce(sum(spend) FILTER (WHERE platform = 'display'), 0) AS display,
    coalesce(sum(spend) FILTER (WHERE platform = 'shopping'), 0) AS shopping,
    coalesce(sum(spend) FILTER (WHERE platform = 'audio'), 0) AS audio,
    coalesce(sum(spend) FILTER (WHERE platform IS NULL OR platform NOT IN ('search', 'social', 'video', 'display', 'shopping', 'audio')), 0) AS other
  FROM ads_spend_raw WHERE date IS NOT NULL GROUP BY date
)
SELECT *, search + social + video + display + shopping + audio + other AS total FROM p
