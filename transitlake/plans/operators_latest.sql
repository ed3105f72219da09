-- One row per trimmed operator id, from its latest snapshot row.
SELECT id, name, town, phone, url, email
FROM (
  SELECT trim(operatorref, ' ') AS id, trim(operatorname, ' ') AS name, trim(town, ' ') AS town,
         trim(phone, ' ') AS phone, trim(url, ' ') AS url, trim(email, ' ') AS email, ingested_at
  FROM operator_snapshots
)
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY ingested_at DESC NULLS LAST, id NULLS LAST, name NULLS LAST, town NULLS LAST, phone NULLS LAST,
           url NULLS LAST, email NULLS LAST) = 1
