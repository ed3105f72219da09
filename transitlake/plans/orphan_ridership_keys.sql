-- Ridership keys matching nothing in the register, with their rows and validations.
SELECT network_mode, key_origin, key, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(coalesce(validations, 0)) AS BIGINT) AS total_validations
FROM (
  SELECT network_mode, key_origin, CASE WHEN network_mode = 'FER' THEN point_id ELSE line_group_id END AS key, validations
  FROM {{daily_validations_fact}}
)
WHERE key IS NOT NULL AND (
     (network_mode = 'FER' AND key_origin = 'ARRET' AND key NOT IN (SELECT id FROM {{stops_latest}} WHERE id IS NOT NULL))
  OR (network_mode = 'FER' AND key_origin = 'ZDC_A_CONFIRMER' AND key NOT IN (SELECT id FROM {{interchanges_latest}} WHERE id IS NOT NULL))
  OR (network_mode = 'FER' AND key_origin = 'INCONNU_2025' AND key NOT IN (SELECT id FROM {{stops_latest}} WHERE id IS NOT NULL)
      AND key NOT IN (SELECT id FROM {{interchanges_latest}} WHERE id IS NOT NULL))
  OR (network_mode = 'SURFACE' AND key NOT IN (SELECT line_group_id FROM {{line_groups_represented}}))
)
GROUP BY 1, 2, 3
