-- Monthly validations per mode and fare category, with the category's share of the month.
SELECT month, network_mode, fare_category, total_validations, suppressed_rows, rows,
       CASE WHEN sum(total_validations) OVER (PARTITION BY month, network_mode) <> 0
            THEN total_validations / sum(total_validations) OVER (PARTITION BY month, network_mode) END AS share_of_month
FROM (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, network_mode, fare_category,
         CAST(sum(coalesce(validations, 0)) AS BIGINT) AS total_validations,
         CAST(count(*) FILTER (WHERE is_suppressed) AS BIGINT) AS suppressed_rows,
         CAST(count(*) AS BIGINT) AS rows
  FROM {{daily_validations_fact}}
  GROUP BY 1, 2, 3
)
