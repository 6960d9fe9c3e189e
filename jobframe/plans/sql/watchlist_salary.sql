SELECT w.position, w.label,
  (SELECT count(*) FROM curated c
   WHERE contains(lower(c.company), w.p1) OR contains(lower(c.company), w.p2)) AS postings,
  (SELECT avg(avg_salary_yearly) FROM curated c
   WHERE contains(lower(c.company), w.p1) OR contains(lower(c.company), w.p2)) AS average_salary
FROM (VALUES (1, 'Facebook/Meta', 'facebook', 'meta'), (2, 'Apple', 'apple', 'apple'),
             (3, 'Amazon', 'amazon', 'amazon'), (4, 'Netflix', 'netflix', 'netflix'),
             (5, 'Google', 'google', 'google')) AS w(position, label, p1, p2)
