SELECT company, count(*) AS postings, sum(is_senior)::BIGINT AS senior_postings,
  sum(is_senior) / count(*) AS senior_share
FROM curated GROUP BY company
