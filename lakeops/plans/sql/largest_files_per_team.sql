WITH tf AS (
    SELECT t.team, p.path, p.size_bytes FROM path_inventory p
    JOIN teams t ON starts_with(p.path, '/lake/' || t.division || '/' || t.team || '/')
    WHERE p.kind = 'file' AND p.size_bytes IS NOT NULL
),
r AS (SELECT team, CAST(row_number() OVER (PARTITION BY team ORDER BY size_bytes DESC, path) AS INTEGER) AS rank, path, size_bytes FROM tf)
SELECT * FROM r WHERE rank <= 10
