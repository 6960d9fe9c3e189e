SELECT title_category,
  count(*) FILTER (WHERE is_remote) AS remote_postings,
  avg(avg_salary_yearly) FILTER (WHERE is_remote) AS remote_mean,
  count(*) FILTER (WHERE NOT is_remote) AS other_postings,
  avg(avg_salary_yearly) FILTER (WHERE NOT is_remote) AS other_mean,
  avg(avg_salary_yearly) FILTER (WHERE is_remote) / avg(avg_salary_yearly) FILTER (WHERE NOT is_remote) AS ratio
FROM curated GROUP BY title_category
