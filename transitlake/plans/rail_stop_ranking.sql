-- Stops ranked by total validations, then name, town and granularity, NULLs last.
SELECT CAST(row_number() OVER (ORDER BY total_validations DESC, name NULLS LAST, town NULLS LAST,
                                        granularity NULLS LAST) AS INTEGER) AS position,
       name, town, granularity, total_validations
FROM {{rail_stop_totals}}
