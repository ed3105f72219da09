-- Rows of each table a register refresh writes (the calendar runs to today + 365 days).
SELECT 'operator_stops' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {{operator_stops_latest}}
UNION ALL SELECT 'stops', count(*) FROM {{stops_latest}}
UNION ALL SELECT 'stop_areas', count(*) FROM {{stop_areas_latest}}
UNION ALL SELECT 'interchanges', count(*) FROM {{interchanges_latest}}
UNION ALL SELECT 'lines', count(*) FROM {{lines_preferred}}
UNION ALL SELECT 'operators', count(*) FROM {{operators_latest}}
UNION ALL SELECT 'dim_stop_or_interchange', count(*) FROM {{stop_or_interchange_points}}
UNION ALL SELECT 'dim_line_group', count(*) FROM {{line_groups_represented}}
UNION ALL SELECT 'dim_operator', count(*) FROM {{operators_latest}}
UNION ALL SELECT 'dim_calendar', date_diff('day', DATE '2015-01-01', CAST(current_date + INTERVAL 365 DAY AS DATE)) + 1
UNION ALL SELECT 'dim_fare_category', 7
