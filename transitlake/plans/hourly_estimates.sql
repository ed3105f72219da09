-- Average daily count of a stop and period spread over its mean hourly shares.
SELECT s.point_id, s.period_label, s.day_type, s.hour_band, d.avg_daily, s.mean_share,
       d.avg_daily * s.mean_share / 100.0 AS estimated_validations
FROM (
  SELECT point_id, period_label, day_type, hour_band, avg(share) AS mean_share
  FROM {{rail_profile_conformed}}
  WHERE point_id IS NOT NULL AND share IS NOT NULL
  GROUP BY 1, 2, 3, 4
) s
JOIN (
  SELECT point_id, period_label, sum(coalesce(validations, 0)) / count(DISTINCT day) AS avg_daily
  FROM {{rail_counts_conformed}}
  WHERE day IS NOT NULL AND point_id IS NOT NULL
  GROUP BY 1, 2
) d ON s.point_id = d.point_id AND s.period_label = d.period_label
