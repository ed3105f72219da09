-- Stops added, removed or changed between each snapshot and the one before it.
SELECT s.ingested_at, c.id, c.change, c.previous_version, c.current_version
FROM (
  SELECT coalesce(n.snap, p.snap + 1) AS snap,
         CASE WHEN n.snap IS NOT NULL THEN n.id ELSE p.id END AS id,
         CASE WHEN p.snap IS NULL THEN 'added'
              WHEN n.snap IS NULL THEN 'removed'
              WHEN n.version IS DISTINCT FROM p.version OR n.name IS DISTINCT FROM p.name
                OR n.town IS DISTINCT FROM p.town OR n.mode IS DISTINCT FROM p.mode
                OR n.fare_zone IS DISTINCT FROM p.fare_zone OR n.stop_area_id IS DISTINCT FROM p.stop_area_id
                OR n.x_lambert93 IS DISTINCT FROM p.x_lambert93 OR n.y_lambert93 IS DISTINCT FROM p.y_lambert93
              THEN 'changed' END AS change,
         p.version AS previous_version, n.version AS current_version
  FROM {{stops_per_snapshot}} n
  FULL OUTER JOIN {{stops_per_snapshot}} p ON n.id IS NOT DISTINCT FROM p.id AND n.snap = p.snap + 1
) c
JOIN (SELECT ingested_at, row_number() OVER (ORDER BY ingested_at) AS snap
      FROM (SELECT DISTINCT ingested_at FROM stop_snapshots)) s ON c.snap = s.snap
WHERE c.change IS NOT NULL AND c.snap > 1
