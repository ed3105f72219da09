-- Each quay resolved to its stop, stop area and interchange, with the depth that resolves.
SELECT q.id AS quay_id, q.stop_id, s.stop_area_id, a.interchange_id,
       CAST(CASE WHEN s.id IS NULL THEN 0 WHEN a.id IS NULL THEN 1 WHEN i.id IS NULL THEN 2 ELSE 3 END AS INTEGER) AS depth
FROM {{operator_stops_latest}} q
LEFT JOIN {{stops_latest}} s ON q.stop_id = s.id
LEFT JOIN {{stop_areas_latest}} a ON s.stop_area_id = a.id
LEFT JOIN (SELECT DISTINCT id FROM {{interchanges_latest}}) i ON a.interchange_id = i.id
