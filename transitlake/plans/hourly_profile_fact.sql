-- Rail and surface hourly shares stacked under one layout, the period dropped.
SELECT point_id, key_origin, CAST(NULL AS VARCHAR) AS line_group_id, day_type, hour_band, share, network_mode
FROM {{rail_profile_conformed}}
UNION ALL
SELECT NULL, NULL, line_group_id, day_type, hour_band, share, network_mode
FROM {{surface_profile_conformed}}
