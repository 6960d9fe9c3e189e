WITH t AS (
  SELECT job_url, company, list_filter([
    CASE WHEN contains(lower(company), 'facebook') OR contains(lower(company), 'meta') THEN 'Facebook/Meta' END,
    CASE WHEN contains(lower(company), 'apple') THEN 'Apple' END,
    CASE WHEN contains(lower(company), 'amazon') THEN 'Amazon' END,
    CASE WHEN contains(lower(company), 'netflix') THEN 'Netflix' END,
    CASE WHEN contains(lower(company), 'google') THEN 'Google' END], lambda x: x IS NOT NULL) AS labels
  FROM raw_postings)
SELECT * FROM t WHERE len(labels) > 0
