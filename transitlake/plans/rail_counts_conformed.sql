-- Rail daily counts with one stop key, clean day, count and fare label.
SELECT day, operator_id, network_id, stop_code, stop_label, point_id, key_origin, fare_category, validations, is_suppressed, network_mode, source_file, period_label
FROM {{rail_counts_cleaned}}
