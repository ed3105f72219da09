-- Stop days more than three deviations away from the previous four weeks.
SELECT point_id, day, daily_total AS total, CAST(baseline_days AS INTEGER) AS baseline_days, mean, std,
       (daily_total - mean) / std AS z
FROM (
  SELECT point_id, day, daily_total,
         count(daily_total) OVER w AS baseline_days, avg(daily_total) OVER w AS mean, stddev_pop(daily_total) OVER w AS std
  FROM {{stop_daily_totals}}
  WINDOW w AS (PARTITION BY point_id ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
WHERE baseline_days >= 14 AND std > 0 AND abs((daily_total - mean) / std) > 3
