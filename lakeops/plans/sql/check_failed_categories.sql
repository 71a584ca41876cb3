WITH norm AS (
    SELECT run_id, seq, name, category, operation, upper(trim(status)) AS status, message, details, ts
    FROM (SELECT DISTINCT * FROM check_log)
),
f AS (
    SELECT run_id, category, count(*) AS failures, min(seq) AS first_seq
    FROM norm WHERE status = 'FAIL' GROUP BY run_id, category
)
SELECT run_id, category, failures, first_seq,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY first_seq, category) AS INTEGER) AS rank
FROM f
