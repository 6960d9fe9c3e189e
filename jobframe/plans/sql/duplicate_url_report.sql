SELECT job_url, count(*) AS copies, count(DISTINCT source_file) AS files,
  count(DISTINCT (source_file, landed_at)) AS loads, count(DISTINCT date_posted) AS distinct_dates
FROM raw_postings GROUP BY job_url HAVING count(*) >= 2
