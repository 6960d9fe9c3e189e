SELECT title, company,
  coalesce(location, 'San Francisco, CA') AS location,
  coalesce(job_type, 'fulltime') AS job_type,
  coalesce(date_posted, '2024-02-10') AS date_posted,
  coalesce(is_remote, false) AS is_remote,
  coalesce(num_urgent_words, '0') AS num_urgent_words,
  benefits, description,
  (min_yearly + max_yearly) / 2 AS avg_salary_yearly,
  is_senior, title_category, site,
  min_yearly, max_yearly
FROM annual
WHERE (min_yearly + max_yearly) / 2 IS NOT NULL
  AND NOT isnan((min_yearly + max_yearly) / 2)
  AND description IS NOT NULL
  AND company IS NOT NULL
  AND company NOT IN ('Prophecy Games', 'Exhibit Experience', 'Trucadence LLC')
