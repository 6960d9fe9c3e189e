WITH c AS (
  SELECT site, count(*) AS postings,
    count(*) FILTER (WHERE job_type = 'fulltime' AND (
           ("interval" = 'yearly' AND min_amount >= 100000 AND NOT isnan(min_amount)) OR
           ("interval" = 'hourly' AND min_amount >= 50 AND NOT isnan(min_amount)))) AS relevant
  FROM raw_postings GROUP BY site)
SELECT site, postings, relevant, round(relevant * 100.0 / postings, 1)::DOUBLE AS percent FROM c
