SELECT try_strptime(date_posted, '%Y-%m-%d')::DATE AS day, site, count(*) AS postings
FROM raw_postings
WHERE regexp_full_match(date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date_posted, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
