-- One row per line and snapshot, chosen as for the preferred line, numbered by snapshot order.
SELECT p.*, s.snap
FROM (
  SELECT id, name, status, line_group_id, operator_id, mode, ingested_at
  FROM (
    SELECT id_line AS id, trim(name_line, ' ') AS name, trim(shortname_line, ' ') AS short_name,
           trim(transportmode, ' ') AS mode, trim(transportsubmode, ' ') AS submode, trim(operatorref, ' ') AS operator_id,
           trim(operatorname, ' ') AS operator_name, trim(networkname, ' ') AS network_name,
           id_groupoflines AS line_group_id, valid_fromdate AS valid_from, valid_todate AS valid_to,
           upper(trim(status, ' ')) AS status, CASE WHEN upper(status) = 'ACTIVE' THEN 0 ELSE 1 END AS inactive, ingested_at
    FROM line_snapshots
  )
  QUALIFY row_number() OVER (
    PARTITION BY id, ingested_at
    ORDER BY inactive, id NULLS LAST, name NULLS LAST, short_name NULLS LAST, mode NULLS LAST, submode NULLS LAST,
             operator_id NULLS LAST, operator_name NULLS LAST, network_name NULLS LAST, line_group_id NULLS LAST,
             valid_from NULLS LAST, valid_to NULLS LAST, status NULLS LAST) = 1
) p
JOIN (SELECT ingested_at, row_number() OVER (ORDER BY ingested_at) AS snap
      FROM (SELECT DISTINCT ingested_at FROM line_snapshots)) s ON p.ingested_at = s.ingested_at
