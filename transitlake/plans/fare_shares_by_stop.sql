-- Share of each fare category in the validations of every stop key.
SELECT point_id, total,
       CASE WHEN total <> 0 THEN navigo / total END AS navigo,
       CASE WHEN total <> 0 THEN imagine_r / total END AS imagine_r,
       CASE WHEN total <> 0 THEN amethyste / total END AS amethyste,
       CASE WHEN total <> 0 THEN tst / total END AS tst,
       CASE WHEN total <> 0 THEN fgt / total END AS fgt,
       CASE WHEN total <> 0 THEN autre_titre / total END AS autre_titre,
       CASE WHEN total <> 0 THEN non_defini / total END AS non_defini,
       CASE WHEN total <> 0 THEN other / total END AS other
FROM (
  SELECT point_id, CAST(sum(v) AS BIGINT) AS total,
         coalesce(sum(v) FILTER (WHERE fare_category = 'NAVIGO'), 0) AS navigo,
         coalesce(sum(v) FILTER (WHERE fare_category = 'IMAGINE R'), 0) AS imagine_r,
         coalesce(sum(v) FILTER (WHERE fare_category = 'AMETHYSTE'), 0) AS amethyste,
         coalesce(sum(v) FILTER (WHERE fare_category = 'TST'), 0) AS tst,
         coalesce(sum(v) FILTER (WHERE fare_category = 'FGT'), 0) AS fgt,
         coalesce(sum(v) FILTER (WHERE fare_category = 'AUTRE TITRE'), 0) AS autre_titre,
         coalesce(sum(v) FILTER (WHERE fare_category = 'NON DEFINI'), 0) AS non_defini,
         coalesce(sum(v) FILTER (WHERE fare_category IS NULL OR fare_category NOT IN
           ('NAVIGO', 'IMAGINE R', 'AMETHYSTE', 'TST', 'FGT', 'AUTRE TITRE', 'NON DEFINI')), 0) AS other
  FROM (SELECT point_id, fare_category, coalesce(validations, 0) AS v FROM {{rail_counts_conformed}} WHERE point_id IS NOT NULL)
  GROUP BY 1
)
