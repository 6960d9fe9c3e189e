SELECT w.position, w.label,
  (SELECT count(*) FROM raw_postings r
   WHERE contains(lower(r.company), w.p1) OR contains(lower(r.company), w.p2)) AS postings
FROM (VALUES (1, 'Facebook/Meta', 'facebook', 'meta'), (2, 'Apple', 'apple', 'apple'),
             (3, 'Amazon', 'amazon', 'amazon'), (4, 'Netflix', 'netflix', 'netflix'),
             (5, 'Google', 'google', 'google')) AS w(position, label, p1, p2)
