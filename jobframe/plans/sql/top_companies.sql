SELECT company, avg(avg_salary_yearly) AS average_salary
FROM curated GROUP BY company ORDER BY average_salary DESC, company LIMIT 20
