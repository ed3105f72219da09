-- Rows, distinct rows and same-name deliveries per accepted file of each raw feed.
SELECT feed, file_id, source_file, rows, distinct_rows,
       CAST(count(*) OVER (PARTITION BY feed, source_file) AS BIGINT) AS same_name_files
FROM (
  SELECT a.feed, a.file_id, f.source_file, a.rows, d.distinct_rows
  FROM (
    SELECT 'NB_FER' AS feed, file_id, CAST(count(*) AS BIGINT) AS rows FROM rail_day_counts GROUP BY 2
    UNION ALL SELECT 'NB_SURFACE', file_id, count(*) FROM surface_day_counts GROUP BY 2
    UNION ALL SELECT 'PROFIL_FER', file_id, count(*) FROM rail_hour_profiles GROUP BY 2
    UNION ALL SELECT 'PROFIL_SURFACE', file_id, count(*) FROM surface_hour_profiles GROUP BY 2
  ) a
  JOIN (
    SELECT 'NB_FER' AS feed, file_id, CAST(count(*) AS BIGINT) AS distinct_rows FROM (SELECT DISTINCT * FROM rail_day_counts) GROUP BY 2
    UNION ALL SELECT 'NB_SURFACE', file_id, count(*) FROM (SELECT DISTINCT * FROM surface_day_counts) GROUP BY 2
    UNION ALL SELECT 'PROFIL_FER', file_id, count(*) FROM (SELECT DISTINCT * FROM rail_hour_profiles) GROUP BY 2
    UNION ALL SELECT 'PROFIL_SURFACE', file_id, count(*) FROM (SELECT DISTINCT * FROM surface_hour_profiles) GROUP BY 2
  ) d ON a.feed = d.feed AND a.file_id = d.file_id
  JOIN {{accepted_file_lineage}} f ON a.file_id = f.file_id
)
