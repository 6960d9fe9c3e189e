SELECT job_url, "interval", min_clean AS min_amount, max_clean AS max_amount, is_hourly,
  min_yearly, max_yearly, (min_yearly + max_yearly) / 2 AS avg_salary_yearly
FROM annual
