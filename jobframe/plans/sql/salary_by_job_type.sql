SELECT job_type, count(*) AS postings, avg(avg_salary_yearly) AS average_salary
FROM curated GROUP BY job_type
