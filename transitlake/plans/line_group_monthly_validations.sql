-- Monthly surface validations per line group, labelled from the line-group dimension.
SELECT m.month, m.line_group_id, m.total_validations, m.suppressed_rows, g.name, g.mode, g.operator_id
FROM (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, line_group_id,
         CAST(sum(coalesce(validations, 0)) AS BIGINT) AS total_validations,
         CAST(count(*) FILTER (WHERE is_suppressed) AS BIGINT) AS suppressed_rows
  FROM {{daily_validations_fact}}
  WHERE network_mode = 'SURFACE'
  GROUP BY 1, 2
) m
LEFT JOIN {{line_groups_represented}} g ON m.line_group_id = g.line_group_id
