-- Row count and latest ingestion time of each raw register snapshot table.
SELECT 'quay_snapshots' AS table_name, CAST(count(*) AS BIGINT) AS rows, max(ingested_at) AS latest_ingested_at FROM quay_snapshots
UNION ALL SELECT 'stop_snapshots', count(*), max(ingested_at) FROM stop_snapshots
UNION ALL SELECT 'stop_area_snapshots', count(*), max(ingested_at) FROM stop_area_snapshots
UNION ALL SELECT 'interchange_snapshots', count(*), max(ingested_at) FROM interchange_snapshots
UNION ALL SELECT 'line_snapshots', count(*), max(ingested_at) FROM line_snapshots
UNION ALL SELECT 'operator_snapshots', count(*), max(ingested_at) FROM operator_snapshots
