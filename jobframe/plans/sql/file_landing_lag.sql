WITH d AS (
  SELECT source_file, landed_at,
    CASE WHEN regexp_full_match(date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(date_posted, '%Y-%m-%d')::DATE END AS day
  FROM raw_postings)
SELECT source_file, landed_at, count(*) AS rows, count(day) AS dated_rows, min(day) AS oldest_day,
  max(day) AS newest_day, (timezone('UTC', landed_at)::DATE - max(day))::INTEGER AS lag_days
FROM d GROUP BY source_file, landed_at
