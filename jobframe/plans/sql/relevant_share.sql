WITH c AS (
  SELECT count(*) FILTER (WHERE job_type = 'fulltime' AND (
           ("interval" = 'yearly' AND min_amount >= 100000 AND NOT isnan(min_amount)) OR
           ("interval" = 'hourly' AND min_amount >= 50 AND NOT isnan(min_amount)))) AS a,
         count(*) AS total
  FROM raw_postings)
SELECT 'Relevant Jobs' AS label, a AS postings,
  CASE WHEN total > 0 THEN round(a * 100.0 / total, 1)::DOUBLE END AS percent FROM c
UNION ALL
SELECT 'Other Jobs', total - a,
  CASE WHEN total > 0 THEN round((total - a) * 100.0 / total, 1)::DOUBLE END FROM c
