-- Latest version of each stop area.
SELECT id, version, name, x_centroid, y_centroid, town, town_code, mode, interchange_id, last_changed
FROM (
  SELECT zdaid AS id,
         CASE WHEN regexp_full_match(trim(zdaversion, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(zdaversion, ' ') AS INTEGER) END AS version,
         trim(zdaname, ' ') AS name, CAST(zdaxepsg2154 AS DOUBLE) AS x_centroid, CAST(zdayepsg2154 AS DOUBLE) AS y_centroid,
         trim(zdatown, ' ') AS town, zdapostalregion AS town_code, trim(zdatype, ' ') AS mode, zdcid AS interchange_id,
         zdachanged AS last_changed, ingested_at
  FROM stop_area_snapshots
)
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY version DESC NULLS LAST, last_changed DESC NULLS LAST, ingested_at DESC NULLS LAST,
           id NULLS LAST, version NULLS LAST, name NULLS LAST, x_centroid NULLS LAST, y_centroid NULLS LAST,
           town NULLS LAST, town_code NULLS LAST, mode NULLS LAST, interchange_id NULLS LAST, last_changed NULLS LAST) = 1
