SELECT title_category, count(*) AS postings,
  quantile_disc(avg_salary_yearly, 0.25) AS p25, quantile_disc(avg_salary_yearly, 0.5) AS p50,
  quantile_disc(avg_salary_yearly, 0.75) AS p75, quantile_disc(avg_salary_yearly, 0.9) AS p90
FROM curated GROUP BY title_category
