SELECT substr(date_posted, 1, 7) AS month, title_category, count(*) AS postings,
  avg(avg_salary_yearly) AS average_salary
FROM curated
WHERE regexp_full_match(date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_posted, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
