-- Trailing seven-calendar-day totals per stop key.
SELECT point_id, day, daily_total, rolling_7d, rolling_7d / 7.0 AS rolling_avg
FROM (
  SELECT point_id, day, daily_total,
         CAST(sum(daily_total) OVER (PARTITION BY point_id ORDER BY day
              RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
  FROM {{stop_daily_totals}}
)
