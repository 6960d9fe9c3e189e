SELECT DISTINCT job_url, site, title, company, company_url, location, job_type, date_posted, "interval",
  min_amount, max_amount, currency, is_remote, num_urgent_words, benefits, emails, description, source_file
FROM raw_postings
