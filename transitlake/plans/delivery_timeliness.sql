-- Files, names, delivery span and late files per feed and period.
SELECT feed, period_label, CAST(count(*) AS BIGINT) AS files, CAST(count(DISTINCT file_name) AS BIGINT) AS distinct_names,
       min(modified_at) AS first_delivery, max(modified_at) AS last_delivery,
       CAST(count(*) FILTER (WHERE modified_at >= CAST(period_end + INTERVAL 91 DAY AS TIMESTAMP)) AS BIGINT) AS late_files
FROM (
  SELECT c.feed, c.period_label, c.file_name, l.modified_at,
         CAST(make_date(CAST(substr(c.period_label, 1, 4) AS INTEGER), 1, 1)
              + to_months(CASE substr(c.period_label, 5, 1) WHEN 'S' THEN 6 ELSE 3 END * CAST(substr(c.period_label, 6, 1) AS INTEGER))
              - INTERVAL 1 DAY AS DATE) AS period_end
  FROM {{landed_file_classes}} c JOIN landed_files l ON c.file_id = l.file_id
  WHERE c.accepted
)
GROUP BY 1, 2
