-- NULL join keys in each conformed ridership feed.
SELECT table_name, key_column, null_keys, CASE WHEN null_keys = 0 THEN 'OK' ELSE 'A INVESTIGUER' END AS status
FROM (
  SELECT 'rail_counts' AS table_name, 'point_id' AS key_column,
         CAST(count(*) FILTER (WHERE point_id IS NULL) AS BIGINT) AS null_keys FROM {{rail_counts_conformed}}
  UNION ALL SELECT 'surface_counts', 'line_group_id', count(*) FILTER (WHERE line_group_id IS NULL) FROM {{surface_counts_conformed}}
  UNION ALL SELECT 'rail_profile', 'point_id', count(*) FILTER (WHERE point_id IS NULL) FROM {{rail_profile_conformed}}
  UNION ALL SELECT 'surface_profile', 'line_group_id', count(*) FILTER (WHERE line_group_id IS NULL) FROM {{surface_profile_conformed}}
)
