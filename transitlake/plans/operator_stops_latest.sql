-- Latest version of each operator stop (quay).
SELECT id, version, name, x_lambert93, y_lambert93, town, town_code, mode, fare_zone, stop_id, geopoint, last_changed
FROM (
  SELECT artid AS id,
         CASE WHEN regexp_full_match(trim(artversion, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(artversion, ' ') AS INTEGER) END AS version,
         trim(artname, ' ') AS name, CAST(artxepsg2154 AS DOUBLE) AS x_lambert93, CAST(artyepsg2154 AS DOUBLE) AS y_lambert93,
         trim(arttown, ' ') AS town, artpostalregion AS town_code, trim(arttype, ' ') AS mode, artfarezone AS fare_zone,
         arrid AS stop_id, artgeopoint AS geopoint, artchanged AS last_changed, ingested_at
  FROM quay_snapshots
)
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY version DESC NULLS LAST, last_changed DESC NULLS LAST, ingested_at DESC NULLS LAST,
           id NULLS LAST, version NULLS LAST, name NULLS LAST, x_lambert93 NULLS LAST, y_lambert93 NULLS LAST,
           town NULLS LAST, town_code NULLS LAST, mode NULLS LAST, fare_zone NULLS LAST, stop_id NULLS LAST,
           geopoint NULLS LAST, last_changed NULLS LAST) = 1
