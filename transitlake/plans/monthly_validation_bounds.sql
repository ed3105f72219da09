-- Lower and upper bounds of monthly validations given counts withheld below five.
SELECT CAST(date_trunc('month', day) AS DATE) AS month, network_mode,
       CAST(sum(coalesce(validations, 0)) AS BIGINT) AS lower_bound,
       CAST(sum(coalesce(validations, 0)) + 4 * count(*) FILTER (WHERE is_suppressed) AS BIGINT) AS upper_bound,
       CAST(count(*) FILTER (WHERE is_suppressed) AS BIGINT) AS suppressed_rows,
       CAST(count(*) FILTER (WHERE validations IS NULL AND NOT coalesce(is_suppressed, false)) AS BIGINT) AS unknown_rows
FROM {{daily_validations_fact}}
GROUP BY 1, 2
