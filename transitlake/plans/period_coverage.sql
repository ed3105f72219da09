-- Raw rows and files per feed and period label.
SELECT feed, period_label, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT file_id) AS BIGINT) AS files
FROM {{raw_feed_rows}}
GROUP BY 1, 2
ORDER BY 1, 2
