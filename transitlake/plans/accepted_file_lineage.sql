-- Source file and period label of every accepted landed file.
SELECT file_id, file_name AS source_file, period_label
FROM {{landed_file_classes}}
WHERE accepted
