WITH norm AS (
    SELECT run_id, seq, name, category, operation, upper(trim(status)) AS status, message, details, ts
    FROM (SELECT DISTINCT * FROM check_log)
),
cats(category, label, required_for) AS (VALUES
    ('Database Access', 'Database Access', 'Basic connectivity'),
    ('Create Permissions', 'CREATE Tables', 'Creating new tables/schemas'),
    ('Write Permissions', 'INSERT/WRITE Data', 'Loading data into tables'),
    ('Read Permissions', 'SELECT/READ Data', 'Querying and analyzing data'),
    ('Update Permissions', 'UPDATE/ALTER Tables', 'Modifying table structure/data'),
    ('Delete Permissions', 'DELETE/DROP Tables', 'Removing tables/data')),
runs AS (SELECT DISTINCT run_id FROM norm),
stats AS (
    SELECT run_id, category, count(*) AS total, count(*) FILTER (WHERE status = 'PASS') AS passed
    FROM norm GROUP BY run_id, category
)
SELECT r.run_id, c.category, c.label,
       CASE WHEN coalesce(s.total, 0) = 0 THEN 'NOT RUN' WHEN s.passed = s.total THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(coalesce(s.passed, 0) AS VARCHAR) || '/' || CAST(coalesce(s.total, 0) AS VARCHAR) AS tests_passed,
       c.required_for
FROM runs r CROSS JOIN cats c
LEFT JOIN stats s ON s.run_id = r.run_id AND s.category = c.category
