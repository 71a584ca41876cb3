WITH norm AS (
    SELECT run_id, seq, name, category, operation, upper(trim(status)) AS status, message, details, ts
    FROM (SELECT DISTINCT * FROM check_log)
)
SELECT run_id, category,
       count(*) FILTER (WHERE status = 'PASS') AS pass_count,
       count(*) FILTER (WHERE status = 'FAIL') AS fail_count,
       count(*) FILTER (WHERE status = 'WARNING') AS warning_count
FROM norm GROUP BY run_id, category
