-- Share of count rows withheld below five per stop key and fare category.
SELECT point_id, fare_category, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE is_suppressed) AS BIGINT) AS suppressed_rows,
       CAST(sum(coalesce(validations, 0)) AS BIGINT) AS total_validations,
       count(*) FILTER (WHERE is_suppressed) / count(*) AS suppressed_share
FROM {{rail_counts_conformed}}
WHERE point_id IS NOT NULL
GROUP BY 1, 2
