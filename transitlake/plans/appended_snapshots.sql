-- Rows of each register snapshot (one table, one ingestion time) a first load appends.
SELECT 'quay_snapshots' AS table_name, ingested_at, CAST(count(*) AS BIGINT) AS rows FROM quay_snapshots GROUP BY 2
UNION ALL SELECT 'stop_snapshots', ingested_at, count(*) FROM stop_snapshots GROUP BY 2
UNION ALL SELECT 'stop_area_snapshots', ingested_at, count(*) FROM stop_area_snapshots GROUP BY 2
UNION ALL SELECT 'interchange_snapshots', ingested_at, count(*) FROM interchange_snapshots GROUP BY 2
UNION ALL SELECT 'line_snapshots', ingested_at, count(*) FROM line_snapshots GROUP BY 2
UNION ALL SELECT 'operator_snapshots', ingested_at, count(*) FROM operator_snapshots GROUP BY 2
