-- Landed files the load refuses, with the reason.
SELECT file_id, file_name, feed, period_label, file_kind,
       CASE WHEN period_label IS NULL THEN 'no period in file name' ELSE 'not a data file' END AS reason
FROM {{landed_file_classes}}
WHERE NOT accepted
