-- Count rows failing validation, with every reason in a fixed order.
SELECT feed, source_file, jour, nb_vald, categorie_titre, key, reasons
FROM (
  SELECT feed, source_file, raw_jour AS jour, raw_nb_vald AS nb_vald, raw_categorie_titre AS categorie_titre, key,
         list_filter([
           CASE WHEN day IS NULL THEN 'bad_day' END,
           CASE WHEN raw_nb_vald IS NULL THEN 'missing_count' END,
           CASE WHEN raw_nb_vald IS NOT NULL AND NOT is_suppressed AND validations IS NULL THEN 'bad_count' END,
           CASE WHEN key IS NULL THEN 'no_key' END,
           CASE WHEN fare_category IS NULL OR fare_category NOT IN
                ('NAVIGO', 'IMAGINE R', 'AMETHYSTE', 'TST', 'FGT', 'AUTRE TITRE', 'NON DEFINI') THEN 'unknown_fare' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM (
    SELECT 'NB_FER' AS feed, source_file, raw_jour, raw_nb_vald, raw_categorie_titre, point_id AS key,
           day, is_suppressed, validations, fare_category
    FROM {{rail_counts_cleaned}}
    UNION ALL
    SELECT 'NB_SURFACE', source_file, raw_jour, raw_nb_vald, raw_categorie_titre, line_group_id,
           day, is_suppressed, validations, fare_category
    FROM {{surface_counts_cleaned}}
  )
)
WHERE len(reasons) > 0
