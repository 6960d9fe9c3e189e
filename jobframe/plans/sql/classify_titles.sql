SELECT title, count(*) AS postings, any_value(is_senior) AS is_senior, any_value(title_category) AS title_category
FROM annual GROUP BY title
