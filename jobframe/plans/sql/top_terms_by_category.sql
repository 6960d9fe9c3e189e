WITH t AS (
  SELECT title_category, list_distinct(
    CASE WHEN lower(description) = '' THEN ['']
         WHEN regexp_replace(lower(description), '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(lower(description), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END) AS terms
  FROM curated),
e AS (SELECT title_category, unnest(terms) AS term FROM t),
d AS (SELECT title_category, term, count(*) AS documents FROM e WHERE term <> '' GROUP BY 1, 2),
r AS (SELECT *, (rank() OVER (PARTITION BY title_category ORDER BY documents DESC))::INTEGER AS rank FROM d)
SELECT * FROM r WHERE rank <= 20
