-- Year-over-year change of rail validations per stop key and origin.
SELECT y.point_id, y.key_origin, y.year, y.total_validations, p.total_validations AS previous_total,
       CASE WHEN p.total_validations <> 0
            THEN (y.total_validations - p.total_validations) / p.total_validations END AS change_ratio
FROM (
  SELECT point_id, key_origin, CAST(year(day) AS INTEGER) AS year, CAST(sum(coalesce(validations, 0)) AS BIGINT) AS total_validations
  FROM {{daily_validations_fact}}
  WHERE network_mode = 'FER' AND day IS NOT NULL AND point_id IS NOT NULL
  GROUP BY 1, 2, 3
) y
LEFT JOIN (
  SELECT point_id, key_origin, CAST(year(day) AS INTEGER) AS year, CAST(sum(coalesce(validations, 0)) AS BIGINT) AS total_validations
  FROM {{daily_validations_fact}}
  WHERE network_mode = 'FER' AND day IS NOT NULL AND point_id IS NOT NULL
  GROUP BY 1, 2, 3
) p ON y.point_id = p.point_id AND y.key_origin IS NOT DISTINCT FROM p.key_origin AND p.year = y.year - 1
