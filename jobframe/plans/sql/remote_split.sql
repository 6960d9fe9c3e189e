WITH c AS (SELECT count(*) FILTER (WHERE is_remote IS TRUE) AS a, count(*) AS total FROM raw_postings)
SELECT 'Remote Jobs' AS label, a AS postings,
  CASE WHEN total > 0 THEN round(a * 100.0 / total, 1)::DOUBLE END AS percent FROM c
UNION ALL
SELECT 'Non-Remote Jobs', total - a,
  CASE WHEN total > 0 THEN round((total - a) * 100.0 / total, 1)::DOUBLE END FROM c
