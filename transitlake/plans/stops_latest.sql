-- Latest version of each reference stop.
SELECT id, version, name, x_lambert93, y_lambert93, town, town_code, mode, fare_zone, stop_area_id, geopoint, last_changed
FROM (
  SELECT arrid AS id,
         CASE WHEN regexp_full_match(trim(arrversion, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(arrversion, ' ') AS INTEGER) END AS version,
         trim(arrname, ' ') AS name, CAST(arrxepsg2154 AS DOUBLE) AS x_lambert93, CAST(arryepsg2154 AS DOUBLE) AS y_lambert93,
         trim(arrtown, ' ') AS town, arrpostalregion AS town_code, trim(arrtype, ' ') AS mode, arrfarezone AS fare_zone,
         zdaid AS stop_area_id, arrgeopoint AS geopoint, arrchanged AS last_changed, ingested_at
  FROM stop_snapshots
)
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY version DESC NULLS LAST, last_changed DESC NULLS LAST, ingested_at DESC NULLS LAST,
           id NULLS LAST, version NULLS LAST, name NULLS LAST, x_lambert93 NULLS LAST, y_lambert93 NULLS LAST,
           town NULLS LAST, town_code NULLS LAST, mode NULLS LAST, fare_zone NULLS LAST, stop_area_id NULLS LAST,
           geopoint NULLS LAST, last_changed NULLS LAST) = 1
