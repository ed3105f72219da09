-- Monthly validations per trimmed operator code and mode across both count feeds.
SELECT CAST(date_trunc('month', day) AS DATE) AS month, trim(operator_id, ' ') AS operator_id, network_mode,
       CAST(sum(coalesce(validations, 0)) AS BIGINT) AS total_validations, CAST(count(*) AS BIGINT) AS rows
FROM (
  SELECT day, operator_id, validations, network_mode FROM {{rail_counts_conformed}}
  UNION ALL
  SELECT day, operator_id, validations, network_mode FROM {{surface_counts_conformed}}
)
GROUP BY 1, 2, 3
