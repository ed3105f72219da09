-- Busiest hour band per mode, key, period and day type.
SELECT network_mode, key, period_label, day_type,
       arg_min(hour_band, struct_pack(neg := -mean, band := hour_band)) AS peak_band,
       max(mean) AS peak_share, CAST(count(*) AS BIGINT) AS bands
FROM (
  SELECT network_mode, key, period_label, day_type, hour_band, avg(share) AS mean
  FROM (
    SELECT network_mode, point_id AS key, period_label, day_type, hour_band, share FROM {{rail_profile_conformed}}
    UNION ALL
    SELECT network_mode, line_group_id, period_label, day_type, hour_band, share FROM {{surface_profile_conformed}}
  )
  WHERE key IS NOT NULL AND day_type IS NOT NULL AND hour_band IS NOT NULL AND share IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
)
GROUP BY 1, 2, 3, 4
