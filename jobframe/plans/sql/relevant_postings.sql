SELECT job_url, company, title, "interval", min_amount, source_file
FROM raw_postings
WHERE job_type = 'fulltime' AND (
  ("interval" = 'yearly' AND min_amount >= 100000 AND NOT isnan(min_amount)) OR
  ("interval" = 'hourly' AND min_amount >= 50 AND NOT isnan(min_amount)))
