WITH g AS (
  SELECT title_category, company, count(*) AS postings, avg(avg_salary_yearly) AS average_salary
  FROM curated GROUP BY title_category, company HAVING count(*) >= 3),
r AS (SELECT *, (rank() OVER (PARTITION BY title_category ORDER BY average_salary DESC))::INTEGER AS rank FROM g)
SELECT * FROM r WHERE rank <= 5
