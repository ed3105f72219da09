-- Rows per feed and file name a first load appends.
SELECT feed, source_file, CAST(count(*) AS BIGINT) AS rows
FROM {{raw_feed_rows}}
GROUP BY 1, 2
