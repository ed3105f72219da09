-- Latest version of each interchange.
SELECT id, version, name, x_centroid, y_centroid, town, town_code, dominant_mode, last_changed
FROM (
  SELECT zdcid AS id,
         CASE WHEN regexp_full_match(trim(zdcversion, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(zdcversion, ' ') AS INTEGER) END AS version,
         trim(zdcname, ' ') AS name, CAST(zdcxepsg2154 AS DOUBLE) AS x_centroid, CAST(zdcyepsg2154 AS DOUBLE) AS y_centroid,
         trim(zdctown, ' ') AS town, zdcpostalregion AS town_code, trim(zdctype, ' ') AS dominant_mode,
         zdcchanged AS last_changed, ingested_at
  FROM interchange_snapshots
)
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY version DESC NULLS LAST, last_changed DESC NULLS LAST, ingested_at DESC NULLS LAST,
           id NULLS LAST, version NULLS LAST, name NULLS LAST, x_centroid NULLS LAST, y_centroid NULLS LAST,
           town NULLS LAST, town_code NULLS LAST, dominant_mode NULLS LAST, last_changed NULLS LAST) = 1
