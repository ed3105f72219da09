-- Distinct raw rows, raw values beside cleaned ones: Rail daily counts with one stop key, clean day, count and fare label.
SELECT
  CASE
    WHEN regexp_full_match(j, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(j, '%d/%m/%Y') AS DATE)
    WHEN regexp_full_match(j, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
      THEN CAST(try_strptime(substr(j, 1, 6) || '20' || substr(j, 7, 2), '%d/%m/%Y') AS DATE)
    WHEN regexp_full_match(j, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(j, '%Y-%m-%d') AS DATE)
  END AS day,
  code_stif_trns AS operator_id,
  code_stif_res AS network_id,
  trim(code_stif_arret, ' ') AS stop_code,
  trim(libelle_arret, ' ') AS stop_label,
  CASE
    WHEN id_refa_lda IS NOT NULL THEN trim(id_refa_lda, ' ')
    WHEN id_zdc IS NOT NULL THEN trim(id_zdc, ' ')
    WHEN regexp_full_match(trim(ida, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN CAST(CAST(trunc(CAST(trim(ida, ' ') AS DOUBLE)) AS BIGINT) AS VARCHAR)
  END AS point_id,
  CASE WHEN id_refa_lda IS NOT NULL THEN 'ARRET'
       WHEN id_zdc IS NOT NULL THEN 'ZDC_A_CONFIRMER'
       WHEN ida IS NOT NULL THEN 'INCONNU_2025' END AS key_origin,
  CASE WHEN upper(trim(categorie_titre, ' ')) = 'AUTRES TITRES' THEN 'AUTRE TITRE'
       ELSE upper(trim(categorie_titre, ' ')) END AS fare_category,
  CASE WHEN nb_vald IS NULL OR contains(lower(c), 'moinsde5') THEN NULL
       WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trunc(CAST(c AS DOUBLE)) AS BIGINT) END AS validations,
  CASE WHEN nb_vald IS NULL THEN NULL ELSE contains(lower(c), 'moinsde5') END AS is_suppressed,
  'FER' AS network_mode,
  source_file,
  period_label,
  file_id,
  jour AS raw_jour,
  nb_vald AS raw_nb_vald,
  categorie_titre AS raw_categorie_titre
FROM (
  SELECT r.*, trim(r.jour, ' ') AS j,
         replace(replace(replace(r.nb_vald, ' ', ''), chr(160), ''), chr(8239), '') AS c,
         f.source_file, f.period_label
  FROM (SELECT DISTINCT * FROM rail_day_counts) r JOIN {{accepted_file_lineage}} f ON r.file_id = f.file_id
)
