-- Monthly rail validations per stop area, from stop-level keys.
SELECT CAST(date_trunc('month', f.day) AS DATE) AS month, s.stop_area_id, a.name AS stop_area_name, a.interchange_id,
       CAST(sum(coalesce(f.validations, 0)) AS BIGINT) AS total_validations,
       CAST(count(*) FILTER (WHERE f.is_suppressed) AS BIGINT) AS suppressed_rows,
       CAST(count(DISTINCT f.point_id) AS BIGINT) AS stops
FROM {{daily_validations_fact}} f
JOIN {{stops_latest}} s ON f.point_id = s.id
LEFT JOIN {{stop_areas_latest}} a ON s.stop_area_id = a.id
WHERE f.network_mode = 'FER' AND f.key_origin = 'ARRET'
GROUP BY 1, 2, 3, 4
