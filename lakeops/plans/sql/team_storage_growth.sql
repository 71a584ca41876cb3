WITH tf AS (
    SELECT t.team, p.size_bytes, CAST(date_trunc('month', p.modified_at) AS DATE) AS month
    FROM path_inventory p
    JOIN teams t ON starts_with(p.path, '/lake/' || t.division || '/' || t.team || '/')
    WHERE p.kind = 'file' AND p.size_bytes IS NOT NULL
),
m AS (SELECT team, month, count(*) AS files, sum(size_bytes) AS bytes FROM tf GROUP BY team, month)
SELECT team, month, files, CAST(bytes AS BIGINT) AS bytes,
       CAST(sum(bytes) OVER (PARTITION BY team ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_bytes,
       CAST(bytes - lag(bytes) OVER (PARTITION BY team ORDER BY month) AS BIGINT) AS change_bytes
FROM m
