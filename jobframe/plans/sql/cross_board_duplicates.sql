WITH k AS (
  SELECT lower(regexp_replace(company, '^\s+|\s+$', '', 'g')) AS company_key, lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS title_key, lower(regexp_replace(location, '^\s+|\s+$', '', 'g')) AS location_key, site
  FROM raw_postings WHERE company IS NOT NULL AND title IS NOT NULL AND location IS NOT NULL)
SELECT company_key, title_key, location_key, list_sort(list_distinct(list(site))) AS sites, count(*) AS postings
FROM k GROUP BY 1, 2, 3 HAVING count(DISTINCT site) >= 2
