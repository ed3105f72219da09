-- Unweighted mean share per mode, day type and hour band.
SELECT network_mode, day_type, hour_band, avg(share) AS avg_share
FROM {{hourly_profile_fact}}
GROUP BY 1, 2, 3
