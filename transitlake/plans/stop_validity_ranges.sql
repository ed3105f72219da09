-- Validity ranges of each stop across snapshots: one row per unchanged run.
SELECT r.id, r.version, r.name, r.town, r.mode, r.fare_zone, r.stop_area_id, r.x_lambert93, r.y_lambert93,
       r.effective_from, n.ingested_at AS effective_to, n.ingested_at IS NULL AS is_current
FROM (
  SELECT id, run, arg_min(version, snap) AS version, arg_min(name, snap) AS name, arg_min(town, snap) AS town,
         arg_min(mode, snap) AS mode, arg_min(fare_zone, snap) AS fare_zone, arg_min(stop_area_id, snap) AS stop_area_id,
         arg_min(x_lambert93, snap) AS x_lambert93, arg_min(y_lambert93, snap) AS y_lambert93,
         min(ingested_at) AS effective_from, max(snap) AS last_snap
  FROM (
    SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY snap ROWS UNBOUNDED PRECEDING) AS run
    FROM (
      SELECT *,
             CASE WHEN lag(snap) OVER w IS NULL OR lag(snap) OVER w <> snap - 1
                    OR version IS DISTINCT FROM lag(version) OVER w OR name IS DISTINCT FROM lag(name) OVER w
                    OR town IS DISTINCT FROM lag(town) OVER w OR mode IS DISTINCT FROM lag(mode) OVER w
                    OR fare_zone IS DISTINCT FROM lag(fare_zone) OVER w
                    OR stop_area_id IS DISTINCT FROM lag(stop_area_id) OVER w
                    OR x_lambert93 IS DISTINCT FROM lag(x_lambert93) OVER w
                    OR y_lambert93 IS DISTINCT FROM lag(y_lambert93) OVER w
                  THEN 1 ELSE 0 END AS opens
      FROM {{stops_per_snapshot}}
      WINDOW w AS (PARTITION BY id ORDER BY snap)
    )
  )
  GROUP BY id, run
) r
LEFT JOIN (SELECT ingested_at, row_number() OVER (ORDER BY ingested_at) AS snap
           FROM (SELECT DISTINCT ingested_at FROM stop_snapshots)) n ON n.snap = r.last_snap + 1
