-- Conformed rail counts of the distinct raw rows (lines repeated within a file counted once).
SELECT file_id, day, operator_id, network_id, stop_code, stop_label, point_id, key_origin, fare_category,
       validations, is_suppressed, network_mode, source_file, period_label
FROM {{distinct_rail_counts_cleaned}}
