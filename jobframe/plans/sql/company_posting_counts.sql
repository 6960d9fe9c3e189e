SELECT company, count(*) AS postings, count(DISTINCT job_url) AS distinct_urls,
  count(*) / (SELECT count(*) FROM raw_postings) AS share
FROM raw_postings WHERE company IS NOT NULL GROUP BY company
