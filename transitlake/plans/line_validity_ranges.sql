-- Validity ranges of each line's status, group and operator across snapshots.
SELECT r.id, r.name, r.status, r.line_group_id, r.operator_id, r.mode,
       r.effective_from, n.ingested_at AS effective_to, n.ingested_at IS NULL AS is_current
FROM (
  SELECT id, run, arg_min(name, snap) AS name, arg_min(status, snap) AS status,
         arg_min(line_group_id, snap) AS line_group_id, arg_min(operator_id, snap) AS operator_id,
         arg_min(mode, snap) AS mode, min(ingested_at) AS effective_from, max(snap) AS last_snap
  FROM (
    SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY snap ROWS UNBOUNDED PRECEDING) AS run
    FROM (
      SELECT *,
             CASE WHEN lag(snap) OVER w IS NULL OR lag(snap) OVER w <> snap - 1
                    OR name IS DISTINCT FROM lag(name) OVER w OR status IS DISTINCT FROM lag(status) OVER w
                    OR line_group_id IS DISTINCT FROM lag(line_group_id) OVER w
                    OR operator_id IS DISTINCT FROM lag(operator_id) OVER w OR mode IS DISTINCT FROM lag(mode) OVER w
                  THEN 1 ELSE 0 END AS opens
      FROM {{lines_per_snapshot}}
      WINDOW w AS (PARTITION BY id ORDER BY snap)
    )
  )
  GROUP BY id, run
) r
LEFT JOIN (SELECT ingested_at, row_number() OVER (ORDER BY ingested_at) AS snap
           FROM (SELECT DISTINCT ingested_at FROM line_snapshots)) n ON n.snap = r.last_snap + 1
