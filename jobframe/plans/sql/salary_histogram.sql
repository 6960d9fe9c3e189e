SELECT (floor(avg_salary_yearly / 10000) * 10000)::BIGINT AS bucket, count(*) AS postings
FROM curated GROUP BY 1
