-- First and last day, active days, periods, validations and suppressed rows per stop key.
SELECT point_id, key_origin, min(day) AS first_day, max(day) AS last_day,
       CAST(count(DISTINCT day) AS BIGINT) AS active_days, CAST(count(DISTINCT period_label) AS BIGINT) AS periods,
       CAST(sum(coalesce(validations, 0)) AS BIGINT) AS total_validations,
       CAST(count(*) FILTER (WHERE is_suppressed) AS BIGINT) AS suppressed_rows
FROM {{rail_counts_conformed}}
WHERE day IS NOT NULL AND point_id IS NOT NULL
GROUP BY 1, 2
