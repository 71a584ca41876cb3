WITH norm AS (
    SELECT run_id, seq, name, category, operation, upper(trim(status)) AS status, message, details, ts
    FROM (SELECT DISTINCT * FROM check_log)
)
SELECT run_id, count(*) AS total,
       count(*) FILTER (WHERE status = 'PASS') AS passed,
       count(*) FILTER (WHERE status = 'FAIL') AS failed,
       count(*) FILTER (WHERE status = 'WARNING') AS warnings,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE status = 'PASS') * 100.0 / count(*) ELSE 0.0 END AS pass_rate,
       min(ts) AS started, max(ts) AS ended,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds,
       CASE WHEN count(*) FILTER (WHERE status = 'FAIL') = 0 THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM norm GROUP BY run_id
