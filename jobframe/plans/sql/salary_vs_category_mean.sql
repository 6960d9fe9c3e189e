SELECT company, title, title_category, avg_salary_yearly,
  avg(avg_salary_yearly) OVER (PARTITION BY title_category) AS category_mean,
  avg_salary_yearly - avg(avg_salary_yearly) OVER (PARTITION BY title_category) AS deviation
FROM curated
