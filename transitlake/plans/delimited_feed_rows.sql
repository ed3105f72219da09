-- Feed rows of the accepted text deliveries, with their feed and every feed column.
SELECT r.file_id, r.feed, jour, code_stif_trns, code_stif_res, code_stif_arret, libelle_arret, code_stif_ligne,
       libelle_ligne, id_refa_lda, lda, id_zdc, ida, id_groupoflines, id_groupofligne, categorie_titre, nb_vald,
       cat_jour, trnc_horr_60, pourc_validations, pourcentage_validations, code_tlb_trns, code_tlb_res, code_tlb_lign
FROM (
  SELECT 'NB_FER' AS feed, * FROM rail_day_counts
  UNION ALL BY NAME SELECT 'NB_SURFACE' AS feed, * FROM surface_day_counts
  UNION ALL BY NAME SELECT 'PROFIL_FER' AS feed, * FROM rail_hour_profiles
  UNION ALL BY NAME SELECT 'PROFIL_SURFACE' AS feed, * FROM surface_hour_profiles
) r
JOIN {{landed_file_classes}} c ON r.file_id = c.file_id
WHERE c.accepted AND c.file_kind = 'text'
