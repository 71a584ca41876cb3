WITH norm AS (
    SELECT run_id, seq, name, category, operation, upper(trim(status)) AS status, message, details, ts
    FROM (SELECT DISTINCT * FROM check_log)
)
SELECT * FROM norm WHERE status IN ('PASS', 'FAIL', 'WARNING')
