-- Rail validations rolled up stop, stop area, interchange and grand total.
SELECT CASE WHEN grouping(interchange_id, stop_area_id, stop_id) = 0 THEN 'stop'
            WHEN grouping(interchange_id, stop_area_id, stop_id) = 1 THEN 'area'
            WHEN grouping(interchange_id, stop_area_id, stop_id) = 3 THEN 'interchange'
            ELSE 'total' END AS level,
       interchange_id, stop_area_id, stop_id,
       CAST(sum(coalesce(validations, 0)) AS BIGINT) AS total_validations, CAST(count(*) AS BIGINT) AS rows
FROM (
  SELECT a.interchange_id, s.stop_area_id, f.point_id AS stop_id, f.validations
  FROM {{daily_validations_fact}} f
  JOIN {{stops_latest}} s ON f.point_id = s.id
  LEFT JOIN {{stop_areas_latest}} a ON s.stop_area_id = a.id
  WHERE f.network_mode = 'FER' AND f.key_origin = 'ARRET'
)
GROUP BY ROLLUP (interchange_id, stop_area_id, stop_id)
