-- Average daily validations on weekdays and weekends per year and mode.
SELECT CAST(year(day) AS INTEGER) AS year, network_mode, dayofweek(day) IN (0, 6) AS is_weekend,
       CAST(sum(total) AS BIGINT) AS total_validations, CAST(count(*) AS BIGINT) AS days,
       sum(total) / count(*) AS avg_per_day
FROM (
  SELECT day, network_mode, sum(coalesce(validations, 0)) AS total
  FROM {{daily_validations_fact}}
  WHERE day IS NOT NULL
  GROUP BY 1, 2
)
GROUP BY 1, 2, 3
