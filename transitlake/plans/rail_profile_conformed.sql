-- Rail hourly profiles with one stop key from four aliases, day type, hour band and share.
SELECT
  code_stif_trns AS operator_id,
  code_stif_res AS network_id,
  trim(code_stif_arret, ' ') AS stop_code,
  trim(libelle_arret, ' ') AS stop_label,
  CASE
    WHEN id_refa_lda IS NOT NULL THEN trim(id_refa_lda, ' ')
    WHEN lda IS NOT NULL THEN trim(lda, ' ')
    WHEN id_zdc IS NOT NULL THEN trim(id_zdc, ' ')
    WHEN regexp_full_match(trim(ida, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN CAST(CAST(trunc(CAST(trim(ida, ' ') AS DOUBLE)) AS BIGINT) AS VARCHAR)
  END AS point_id,
  CASE WHEN id_refa_lda IS NOT NULL OR lda IS NOT NULL THEN 'ARRET'
       WHEN id_zdc IS NOT NULL THEN 'ZDC_A_CONFIRMER'
       WHEN ida IS NOT NULL THEN 'INCONNU_2025' END AS key_origin,
  upper(trim(cat_jour, ' ')) AS day_type,
  trim(trnc_horr_60, ' ') AS hour_band,
  CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(s AS DOUBLE) END AS share,
  'FER' AS network_mode,
  source_file,
  period_label
FROM (
  SELECT r.*, replace(trim(coalesce(r.pourc_validations, r.pourcentage_validations), ' '), ',', '.') AS s,
         f.source_file, f.period_label
  FROM rail_hour_profiles r JOIN {{accepted_file_lineage}} f ON r.file_id = f.file_id
)
