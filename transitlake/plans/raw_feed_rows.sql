-- Rows of accepted files in each raw feed, with their file name and period label.
SELECT 'NB_FER' AS feed, r.file_id, f.source_file, f.period_label
FROM rail_day_counts r JOIN {{accepted_file_lineage}} f ON r.file_id = f.file_id
UNION ALL
SELECT 'NB_SURFACE', r.file_id, f.source_file, f.period_label
FROM surface_day_counts r JOIN {{accepted_file_lineage}} f ON r.file_id = f.file_id
UNION ALL
SELECT 'PROFIL_FER', r.file_id, f.source_file, f.period_label
FROM rail_hour_profiles r JOIN {{accepted_file_lineage}} f ON r.file_id = f.file_id
UNION ALL
SELECT 'PROFIL_SURFACE', r.file_id, f.source_file, f.period_label
FROM surface_hour_profiles r JOIN {{accepted_file_lineage}} f ON r.file_id = f.file_id
