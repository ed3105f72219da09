-- Register rows whose parent key is NULL or names no parent row.
SELECT 'quay_to_stop' AS relation, c.id AS child_id, c.stop_id AS parent_id,
       CASE WHEN c.stop_id IS NULL THEN 'missing_parent_key' ELSE 'unknown_parent' END AS problem
FROM {{operator_stops_latest}} c
WHERE c.stop_id IS NULL OR c.stop_id NOT IN (SELECT id FROM {{stops_latest}} WHERE id IS NOT NULL)
UNION ALL
SELECT 'stop_to_stop_area', c.id, c.stop_area_id,
       CASE WHEN c.stop_area_id IS NULL THEN 'missing_parent_key' ELSE 'unknown_parent' END
FROM {{stops_latest}} c
WHERE c.stop_area_id IS NULL OR c.stop_area_id NOT IN (SELECT id FROM {{stop_areas_latest}} WHERE id IS NOT NULL)
UNION ALL
SELECT 'stop_area_to_interchange', c.id, c.interchange_id,
       CASE WHEN c.interchange_id IS NULL THEN 'missing_parent_key' ELSE 'unknown_parent' END
FROM {{stop_areas_latest}} c
WHERE c.interchange_id IS NULL OR c.interchange_id NOT IN (SELECT id FROM {{interchanges_latest}} WHERE id IS NOT NULL)
