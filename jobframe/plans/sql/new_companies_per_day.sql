WITH f AS (
  SELECT company, min(try_strptime(date_posted, '%Y-%m-%d')::DATE) AS day
  FROM raw_postings
  WHERE company IS NOT NULL AND regexp_full_match(date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(date_posted, '%Y-%m-%d') IS NOT NULL
  GROUP BY company)
SELECT day, count(*) AS new_companies FROM f GROUP BY day
