-- The ten busiest stop keys of each month, ties broken by key.
SELECT month, CAST(rank AS INTEGER) AS rank, point_id, total_validations
FROM (
  SELECT month, point_id, total_validations,
         row_number() OVER (PARTITION BY month ORDER BY total_validations DESC, point_id) AS rank
  FROM (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, point_id,
           CAST(sum(coalesce(validations, 0)) AS BIGINT) AS total_validations
    FROM {{rail_counts_conformed}}
    WHERE day IS NOT NULL AND point_id IS NOT NULL
    GROUP BY 1, 2
  )
)
WHERE rank <= 10
