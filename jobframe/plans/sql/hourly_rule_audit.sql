WITH a AS (
  SELECT "interval", min_clean, max_clean,
    coalesce(min_clean < 1000 OR max_clean < 1000, false) AS below,
    coalesce("interval" = 'hourly', false) AS hourly_iv
  FROM annual)
SELECT "interval", count(*) AS postings,
  count(*) FILTER (WHERE min_clean IS NOT NULL OR max_clean IS NOT NULL) AS with_pay,
  count(*) FILTER (WHERE below OR hourly_iv) AS treated_hourly,
  count(*) FILTER (WHERE below AND NOT hourly_iv) AS below_threshold
FROM a GROUP BY "interval"
