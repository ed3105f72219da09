-- Feed, period label, file kind and acceptance of each landed file, from its name.
SELECT file_id, file_name,
       CASE WHEN contains(n, 'profil') THEN 'PROFIL' ELSE 'NB' END
         || '_' || CASE WHEN contains(n, 'fer') THEN 'FER' ELSE 'SURFACE' END AS feed,
       period_label, file_kind,
       period_label IS NOT NULL AND file_kind <> 'other' AS accepted
FROM (
  SELECT file_id, file_name, n,
         CASE
           WHEN regexp_matches(n, '(20[0-9]{2})_?([st])([1-4])') THEN
             regexp_extract(n, '(20[0-9]{2})_?([st])([1-4])', 1)
             || upper(regexp_extract(n, '(20[0-9]{2})_?([st])([1-4])', 2))
             || regexp_extract(n, '(20[0-9]{2})_?([st])([1-4])', 3)
           WHEN regexp_matches(n, '(1er|2eme|3eme|4eme)-trimestre') THEN
             coalesce(nullif(regexp_extract(n, '(1er|2eme|3eme|4eme)-trimestre(-(20[0-9]{2}))?', 3), ''), '2025')
             || 'T' || left(regexp_extract(n, '(1er|2eme|3eme|4eme)-trimestre', 1), 1)
         END AS period_label,
         CASE WHEN suffix(n, '.csv') OR suffix(n, '.txt') THEN 'text'
              WHEN suffix(n, '.parquet') THEN 'parquet'
              ELSE 'other' END AS file_kind
  FROM (SELECT file_id, file_name, lower(file_name) AS n FROM landed_files)
)
