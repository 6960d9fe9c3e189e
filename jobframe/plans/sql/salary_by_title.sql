SELECT title_category, avg(avg_salary_yearly) AS average_salary
FROM curated GROUP BY title_category
