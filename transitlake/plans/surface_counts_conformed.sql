-- Bus and tram daily counts with clean day, count, fare label and line-group key.
SELECT day, operator_id, network_id, line_code, line_label, line_group_id, fare_category, validations, is_suppressed, network_mode, source_file, period_label
FROM {{surface_counts_cleaned}}
