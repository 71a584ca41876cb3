WITH d AS (
    SELECT t.team, p.path FROM path_inventory p
    JOIN teams t ON p.path = '/lake/' || t.division || '/' || t.team
                 OR starts_with(p.path, '/lake/' || t.division || '/' || t.team || '/')
    WHERE p.kind = 'dir'
),
agg AS (
    SELECT d.team, d.path,
           max(s.modified_at) AS newest_modified,
           count(*) FILTER (WHERE s.kind = 'file' AND s.path <> d.path) AS files,
           CAST(coalesce(sum(s.size_bytes) FILTER (WHERE s.kind = 'file' AND s.path <> d.path), 0) AS BIGINT) AS total_bytes
    FROM d JOIN path_inventory s ON s.path = d.path OR starts_with(s.path, d.path || '/')
    GROUP BY d.team, d.path
)
SELECT team, path, newest_modified, files, total_bytes FROM agg
WHERE newest_modified < TIMESTAMP '2024-10-01 00:00:00'
