-- Raw rows per feed after a complete load.
SELECT feed, CAST(count(*) AS BIGINT) AS rows
FROM {{raw_feed_rows}}
GROUP BY 1
