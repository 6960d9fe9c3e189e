SELECT job_url, source_file,
  CASE WHEN lower(description) = '' THEN ['']
       WHEN regexp_replace(lower(description), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
       ELSE regexp_split_to_array(regexp_replace(lower(description), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS tokens,
  len(CASE WHEN lower(description) = '' THEN ['']
       WHEN regexp_replace(lower(description), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
       ELSE regexp_split_to_array(regexp_replace(lower(description), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END)::INTEGER AS n_tokens
FROM raw_postings WHERE description IS NOT NULL
