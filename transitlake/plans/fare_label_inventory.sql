-- Raw fare labels per count feed with what they clean to and whether that is known.
SELECT feed, raw_label, fare_category,
       coalesce(fare_category IN ('NAVIGO', 'IMAGINE R', 'AMETHYSTE', 'TST', 'FGT', 'AUTRE TITRE', 'NON DEFINI'), false) AS known,
       rows
FROM (
  SELECT feed, raw_label,
         CASE WHEN upper(trim(raw_label, ' ')) = 'AUTRES TITRES' THEN 'AUTRE TITRE' ELSE upper(trim(raw_label, ' ')) END AS fare_category,
         rows
  FROM (
    SELECT 'NB_FER' AS feed, categorie_titre AS raw_label, CAST(count(*) AS BIGINT) AS rows FROM rail_day_counts GROUP BY 2
    UNION ALL
    SELECT 'NB_SURFACE', categorie_titre, count(*) FROM surface_day_counts GROUP BY 2
  )
)
