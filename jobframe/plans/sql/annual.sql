SELECT r.*,
  coalesce(a.min_a < 1000 OR a.max_a < 1000 OR r."interval" = 'hourly', false) AS is_hourly,
  a.min_a AS min_clean,
  a.max_a AS max_clean,
  CASE WHEN coalesce(a.min_a < 1000 OR a.max_a < 1000 OR r."interval" = 'hourly', false)
       THEN a.min_a * 2080 ELSE a.min_a END AS min_yearly,
  CASE WHEN coalesce(a.min_a < 1000 OR a.max_a < 1000 OR r."interval" = 'hourly', false)
       THEN a.max_a * 2080 ELSE a.max_a END AS max_yearly,
  CASE WHEN contains(lower(r.title), 'senior') THEN 1 ELSE 0 END::INTEGER AS is_senior,
  CASE WHEN contains(lower(r.title), 'scientist') THEN 'Scientist'
       WHEN contains(lower(r.title), 'engineer') THEN 'Engineer'
       WHEN contains(lower(r.title), 'developer') THEN 'Developer'
       WHEN contains(lower(r.title), 'analyst') THEN 'Analyst'
       ELSE 'Other' END AS title_category
FROM raw_postings r,
LATERAL (SELECT
  CASE WHEN isnan(r.min_amount) THEN NULL ELSE r.min_amount END AS min_a,
  CASE WHEN isnan(r.max_amount) THEN NULL ELSE r.max_amount END AS max_a) a
