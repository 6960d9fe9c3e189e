WITH c AS (
  SELECT title_category, count(*) FILTER (WHERE is_remote IS TRUE) AS remote, count(*) AS total
  FROM annual GROUP BY title_category)
SELECT title_category, remote, total - remote AS non_remote,
  round(remote * 100.0 / total, 1)::DOUBLE AS remote_percent FROM c
