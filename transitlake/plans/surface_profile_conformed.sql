-- Bus and tram hourly profiles; the one-off code_tlb columns are not carried.
SELECT
  code_stif_trns AS operator_id,
  code_stif_res AS network_id,
  trim(code_stif_ligne, ' ') AS line_code,
  trim(libelle_ligne, ' ') AS line_label,
  trim(id_groupofligne, ' ') AS line_group_id,
  upper(trim(cat_jour, ' ')) AS day_type,
  trim(trnc_horr_60, ' ') AS hour_band,
  CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(s AS DOUBLE) END AS share,
  'SURFACE' AS network_mode,
  source_file,
  period_label
FROM (
  SELECT r.*, replace(trim(coalesce(r.pourc_validations, r.pourcentage_validations), ' '), ',', '.') AS s,
         f.source_file, f.period_label
  FROM surface_hour_profiles r JOIN {{accepted_file_lineage}} f ON r.file_id = f.file_id
)
