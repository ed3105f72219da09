-- Rows and filled cells of every source column per feed and period label.
SELECT feed, period_label, column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND trim(v, ' ') <> '') AS BIGINT) AS filled_rows
FROM (
  SELECT * FROM (
    SELECT 'NB_FER' AS feed, f.period_label, t.* EXCLUDE (file_id)
    FROM rail_day_counts t JOIN {{accepted_file_lineage}} f ON t.file_id = f.file_id
  ) s UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (feed, period_label))))
  UNION ALL
  SELECT * FROM (
    SELECT 'NB_SURFACE' AS feed, f.period_label, t.* EXCLUDE (file_id)
    FROM surface_day_counts t JOIN {{accepted_file_lineage}} f ON t.file_id = f.file_id
  ) s UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (feed, period_label))))
  UNION ALL
  SELECT * FROM (
    SELECT 'PROFIL_FER' AS feed, f.period_label, t.* EXCLUDE (file_id)
    FROM rail_hour_profiles t JOIN {{accepted_file_lineage}} f ON t.file_id = f.file_id
  ) s UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (feed, period_label))))
  UNION ALL
  SELECT * FROM (
    SELECT 'PROFIL_SURFACE' AS feed, f.period_label, t.* EXCLUDE (file_id)
    FROM surface_hour_profiles t JOIN {{accepted_file_lineage}} f ON t.file_id = f.file_id
  ) s UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (feed, period_label))))
)
GROUP BY 1, 2, 3
