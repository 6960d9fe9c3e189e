SELECT title_category, is_senior, count(*) AS postings, avg(avg_salary_yearly) AS average_salary
FROM curated GROUP BY title_category, is_senior
