-- Monthly validations per mode (NULL as 0) and suppressed rows.
SELECT CAST(date_trunc('month', day) AS DATE) AS month, network_mode,
       CAST(sum(coalesce(validations, 0)) AS BIGINT) AS total_validations,
       CAST(count(*) FILTER (WHERE is_suppressed) AS BIGINT) AS suppressed_rows
FROM {{daily_validations_fact}}
GROUP BY 1, 2
