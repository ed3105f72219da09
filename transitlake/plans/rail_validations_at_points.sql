-- Rail validations joined to the stop-or-interchange dimension on the id alone.
SELECT f.day, f.point_id, f.key_origin, f.fare_category, f.validations, f.is_suppressed, p.granularity, p.name, p.town
FROM {{daily_validations_fact}} f
JOIN {{stop_or_interchange_points}} p ON f.point_id = p.id
WHERE f.network_mode = 'FER' AND f.key_origin IN ('ARRET', 'ZDC_A_CONFIRMER')
