-- Monthly rail validations per interchange, from stop-level keys and from interchange-level keys.
SELECT coalesce(s.month, k.month) AS month, coalesce(s.interchange_id, k.interchange_id) AS interchange_id,
       CAST(coalesce(s.from_stops, 0) AS BIGINT) AS from_stops,
       CAST(coalesce(k.from_interchange_keys, 0) AS BIGINT) AS from_interchange_keys
FROM (
  SELECT CAST(date_trunc('month', f.day) AS DATE) AS month, a.interchange_id,
         sum(coalesce(f.validations, 0)) AS from_stops
  FROM {{daily_validations_fact}} f
  JOIN {{stops_latest}} st ON f.point_id = st.id
  JOIN {{stop_areas_latest}} a ON st.stop_area_id = a.id
  WHERE f.network_mode = 'FER' AND f.key_origin = 'ARRET' AND a.interchange_id IS NOT NULL
  GROUP BY 1, 2
) s
FULL OUTER JOIN (
  SELECT CAST(date_trunc('month', f.day) AS DATE) AS month, f.point_id AS interchange_id,
         sum(coalesce(f.validations, 0)) AS from_interchange_keys
  FROM {{daily_validations_fact}} f
  WHERE f.network_mode = 'FER' AND f.key_origin = 'ZDC_A_CONFIRMER'
    AND f.point_id IN (SELECT id FROM {{interchanges_latest}} WHERE id IS NOT NULL)
  GROUP BY 1, 2
) k ON s.month IS NOT DISTINCT FROM k.month AND s.interchange_id = k.interchange_id
