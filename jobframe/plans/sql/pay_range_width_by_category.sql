SELECT title_category, count(*) AS postings, avg(max_yearly - min_yearly) AS mean_width,
  min(max_yearly - min_yearly) AS min_width, max(max_yearly - min_yearly) AS max_width
FROM curated GROUP BY title_category
