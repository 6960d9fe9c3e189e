SELECT title, company, location, job_type, date_posted, is_remote, num_urgent_words, benefits, description,
  avg_salary_yearly, is_senior, title_category
FROM curated
