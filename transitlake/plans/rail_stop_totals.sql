-- Total rail validations per stop or interchange name, town and granularity.
SELECT name, town, granularity, CAST(sum(coalesce(validations, 0)) AS BIGINT) AS total_validations
FROM {{rail_validations_at_points}}
GROUP BY 1, 2, 3
