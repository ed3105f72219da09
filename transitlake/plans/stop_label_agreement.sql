-- Stop labels of rail rows against the register name of the matched stop or interchange.
SELECT c.point_id, p.granularity, c.stop_label, p.name, CAST(count(*) AS BIGINT) AS rows,
       trim(regexp_replace(lower(strip_accents(c.stop_label)), '\s+', ' ', 'g'))
         IS NOT DISTINCT FROM trim(regexp_replace(lower(strip_accents(p.name)), '\s+', ' ', 'g')) AS same_name
FROM {{rail_counts_conformed}} c
JOIN {{stop_or_interchange_points}} p ON c.point_id = p.id
WHERE c.key_origin IN ('ARRET', 'ZDC_A_CONFIRMER')
GROUP BY 1, 2, 3, 4
