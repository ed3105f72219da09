-- Rail and surface daily counts stacked under one layout, repeats kept.
SELECT day, point_id, key_origin, CAST(NULL AS VARCHAR) AS line_group_id, fare_category, validations,
       is_suppressed, network_mode
FROM {{rail_counts_conformed}}
UNION ALL
SELECT day, NULL, NULL, line_group_id, fare_category, validations, is_suppressed, network_mode
FROM {{surface_counts_conformed}}
