WITH norm AS (
    SELECT run_id, seq, name, category, operation, upper(trim(status)) AS status, message, details, ts
    FROM (SELECT DISTINCT * FROM check_log)
),
w AS (
    SELECT category, CAST(date_trunc('week', ts) AS DATE) AS week, count(*) AS checks,
           count(*) FILTER (WHERE status = 'FAIL') AS failures
    FROM norm WHERE status IN ('PASS', 'FAIL', 'WARNING') GROUP BY category, week
)
SELECT a.category, a.week, a.checks, a.failures, a.failures / a.checks AS rate,
       (SELECT sum(b.failures) / sum(b.checks) FROM w b
        WHERE b.category = a.category AND b.week BETWEEN a.week - INTERVAL 21 DAY AND a.week) AS moving_rate
FROM w a
