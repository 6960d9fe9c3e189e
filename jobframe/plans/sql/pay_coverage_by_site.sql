WITH a AS (
  SELECT site,
    min_amount IS NOT NULL AND NOT isnan(min_amount) AS lo,
    max_amount IS NOT NULL AND NOT isnan(max_amount) AS hi
  FROM raw_postings)
SELECT site, count(*) AS postings,
  count(*) FILTER (WHERE lo AND hi) AS full_range,
  count(*) FILTER (WHERE lo <> hi) AS one_sided,
  count(*) FILTER (WHERE NOT lo AND NOT hi) AS no_pay
FROM a GROUP BY site
