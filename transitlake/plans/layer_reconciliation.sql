-- Rows and validations per mode across raw, conformed and fact layers.
SELECT r.network_mode, r.raw_rows, c.conformed_rows, f.fact_rows, c.conformed_total, f.fact_total, c.suppressed_rows,
       CASE WHEN r.raw_rows = c.conformed_rows AND c.conformed_rows = f.fact_rows AND c.conformed_total = f.fact_total
            THEN 'OK' ELSE 'MISMATCH' END AS status
FROM (
  SELECT CASE feed WHEN 'NB_FER' THEN 'FER' ELSE 'SURFACE' END AS network_mode, CAST(count(*) AS BIGINT) AS raw_rows
  FROM {{raw_feed_rows}} WHERE feed IN ('NB_FER', 'NB_SURFACE') GROUP BY 1
) r
JOIN (
  SELECT network_mode, CAST(count(*) AS BIGINT) AS conformed_rows,
         CAST(sum(coalesce(validations, 0)) AS BIGINT) AS conformed_total,
         CAST(count(*) FILTER (WHERE is_suppressed) AS BIGINT) AS suppressed_rows
  FROM (SELECT network_mode, validations, is_suppressed FROM {{rail_counts_conformed}}
        UNION ALL SELECT network_mode, validations, is_suppressed FROM {{surface_counts_conformed}})
  GROUP BY 1
) c ON r.network_mode = c.network_mode
JOIN (
  SELECT network_mode, CAST(count(*) AS BIGINT) AS fact_rows, CAST(sum(coalesce(validations, 0)) AS BIGINT) AS fact_total
  FROM {{daily_validations_fact}} GROUP BY 1
) f ON r.network_mode = f.network_mode
