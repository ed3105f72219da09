-- Per period and key origin, rail rows matching stops only, interchanges only, both or neither.
SELECT period_label, key_origin, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE s AND NOT i) AS BIGINT) AS as_stop_only,
       CAST(count(*) FILTER (WHERE i AND NOT s) AS BIGINT) AS as_interchange_only,
       CAST(count(*) FILTER (WHERE s AND i) AS BIGINT) AS as_both,
       CAST(count(*) FILTER (WHERE NOT s AND NOT i) AS BIGINT) AS as_neither
FROM (
  SELECT period_label, key_origin,
         point_id IN (SELECT id FROM {{stops_latest}} WHERE id IS NOT NULL) AS s,
         point_id IN (SELECT id FROM {{interchanges_latest}} WHERE id IS NOT NULL) AS i
  FROM {{rail_counts_conformed}}
  WHERE point_id IS NOT NULL
)
GROUP BY 1, 2
