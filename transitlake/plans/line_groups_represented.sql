-- One row per line group, described by its line with the smallest id.
SELECT line_group_id, id AS example_line_id, name, short_name, mode, submode, operator_id, network_name, status
FROM {{lines_preferred}}
WHERE line_group_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_group_id ORDER BY id NULLS LAST) = 1
