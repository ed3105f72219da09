-- Line groups carrying more than 1% of a year's surface validations.
SELECT year, line_group_id, approx_total
FROM (
  SELECT year, line_group_id, approx_total, sum(approx_total) OVER (PARTITION BY year) AS year_total
  FROM (
    SELECT CAST(year(day) AS INTEGER) AS year, line_group_id, CAST(sum(coalesce(validations, 0)) AS BIGINT) AS approx_total
    FROM {{daily_validations_fact}}
    WHERE network_mode = 'SURFACE' AND day IS NOT NULL AND line_group_id IS NOT NULL
    GROUP BY 1, 2
  )
)
WHERE approx_total > 0.01 * year_total
