WITH d AS (
  SELECT job_url, try_strptime(date_posted, '%Y-%m-%d')::DATE AS day FROM raw_postings
  WHERE regexp_full_match(date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_posted, '%Y-%m-%d') IS NOT NULL)
SELECT job_url, min(day) AS first_day, max(day) AS last_day, (max(day) - min(day))::INTEGER AS gap_days,
  count(DISTINCT day) AS dates
FROM d GROUP BY job_url HAVING count(DISTINCT day) >= 2
