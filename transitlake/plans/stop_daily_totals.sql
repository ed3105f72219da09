-- Validations per stop key and day, over rows with both set.
SELECT point_id, day, CAST(sum(coalesce(validations, 0)) AS BIGINT) AS daily_total
FROM {{rail_counts_conformed}}
WHERE day IS NOT NULL AND point_id IS NOT NULL
GROUP BY 1, 2
