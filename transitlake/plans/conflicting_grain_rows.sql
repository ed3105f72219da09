-- Day, key and fare combinations reported more than once with different counts.
SELECT network_mode, day, key, fare_category, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT struct_pack(v := validations, s := is_suppressed)) AS BIGINT) AS distinct_values,
       min(validations) AS min_validations, max(validations) AS max_validations
FROM (
  SELECT network_mode, day, CASE WHEN network_mode = 'FER' THEN point_id ELSE line_group_id END AS key,
         fare_category, validations, is_suppressed
  FROM {{daily_validations_fact}}
)
WHERE day IS NOT NULL AND key IS NOT NULL AND fare_category IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT struct_pack(v := validations, s := is_suppressed)) > 1
