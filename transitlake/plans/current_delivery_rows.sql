-- Per accepted file name: its newest delivery, the feed holding that file's rows and their count.
SELECT c.source_file, r.feed, c.file_id, CAST(coalesce(r.rows, 0) AS BIGINT) AS rows
FROM (
  SELECT cl.file_name AS source_file, cl.file_id
  FROM {{landed_file_classes}} cl JOIN landed_files l ON cl.file_id = l.file_id
  WHERE cl.accepted
  QUALIFY row_number() OVER (PARTITION BY cl.file_name ORDER BY l.modified_at DESC, cl.file_id DESC) = 1
) c
LEFT JOIN (
  SELECT file_id, arg_max(feed, rows) AS feed, max(rows) AS rows
  FROM (
    SELECT 'NB_FER' AS feed, file_id, count(*) AS rows FROM rail_day_counts GROUP BY 2
    UNION ALL SELECT 'NB_SURFACE', file_id, count(*) FROM surface_day_counts GROUP BY 2
    UNION ALL SELECT 'PROFIL_FER', file_id, count(*) FROM rail_hour_profiles GROUP BY 2
    UNION ALL SELECT 'PROFIL_SURFACE', file_id, count(*) FROM surface_hour_profiles GROUP BY 2
  )
  GROUP BY 1
) r ON c.file_id = r.file_id
