WITH a AS (
  SELECT CASE
    WHEN (min_yearly + max_yearly) / 2 IS NULL OR isnan((min_yearly + max_yearly) / 2) THEN 'missing_salary'
    WHEN description IS NULL THEN 'missing_description'
    WHEN company IS NULL OR company IN ('Prophecy Games', 'Exhibit Experience', 'Trucadence LLC') THEN 'blocked_company'
    ELSE 'kept' END AS reason
  FROM annual)
SELECT r.reason, (SELECT count(*) FROM a WHERE a.reason = r.reason) AS postings
FROM (VALUES ('missing_salary'), ('missing_description'), ('blocked_company'), ('kept')) AS r(reason)
