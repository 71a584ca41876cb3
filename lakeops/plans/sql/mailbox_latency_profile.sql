WITH hol AS (SELECT DISTINCT d FROM calendar_dates WHERE kind = 'holiday' AND d IS NOT NULL),
wd AS (
    SELECT CAST(x AS DATE) AS d FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(x)
    WHERE isodow(CAST(x AS DATE)) <= 5 AND CAST(x AS DATE) NOT IN (SELECT d FROM hol)
),
first AS (
    SELECT x.expectation_id, CAST(m.received_at AS DATE) AS day, min(m.received_at) AS f
    FROM expected_subjects x JOIN mail_messages m
      ON m.mailbox = x.mailbox AND contains(lower(m.subject), lower(x.pattern))
    WHERE m.subject IS NOT NULL AND m.received_at >= TIMESTAMP '2024-01-01 00:00:00'
      AND m.received_at < TIMESTAMP '2025-01-01 00:00:00'
    GROUP BY x.expectation_id, day
),
mins AS (
    SELECT expectation_id, hour(f) * 60 + minute(f) + second(f) / 60.0 AS minute
    FROM first WHERE day IN (SELECT d FROM wd)
),
p AS (
    SELECT expectation_id, count(*) AS days_seen,
           quantile_cont(minute, 0.5) AS median_minute, quantile_cont(minute, 0.9) AS p90_minute,
           min(minute) AS earliest_minute, max(minute) AS latest_minute
    FROM mins GROUP BY expectation_id
)
SELECT x.expectation_id, x.pattern, x.mailbox, coalesce(p.days_seen, 0) AS days_seen,
       p.median_minute, p.p90_minute, p.earliest_minute, p.latest_minute
FROM expected_subjects x LEFT JOIN p ON p.expectation_id = x.expectation_id
