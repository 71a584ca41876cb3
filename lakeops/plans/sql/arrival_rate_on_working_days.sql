WITH m AS (
    SELECT mailbox, subject, received_at FROM mail_messages
    WHERE subject IS NOT NULL AND received_at IS NOT NULL
      AND received_at >= TIMESTAMP '2024-01-01 00:00:00' AND received_at < TIMESTAMP '2024-12-31 00:00:00' + INTERVAL 1 DAY
),
hits AS (
    SELECT x.expectation_id, CAST(m.received_at AS DATE) AS day, max(m.received_at) AS received_at
    FROM expected_subjects x JOIN m ON m.mailbox = x.mailbox AND contains(lower(m.subject), lower(x.pattern))
    GROUP BY x.expectation_id, day
),
hol AS (SELECT DISTINCT d FROM calendar_dates WHERE kind = 'holiday' AND d IS NOT NULL),
days AS (SELECT CAST(x AS DATE) AS d FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(x)),
wd AS (
    SELECT d, CAST(date_trunc('month', d) AS DATE) AS month_start FROM days
    WHERE isodow(d) <= 5 AND d NOT IN (SELECT d FROM hol)
),
cal AS (
    SELECT d, month_start,
           CAST(row_number() OVER (PARTITION BY month_start ORDER BY d) AS INTEGER) AS wd_number,
           CAST(count(*) OVER (PARTITION BY month_start) AS INTEGER) AS month_working_days
    FROM wd
),
n AS (SELECT count(*) AS working_days FROM cal),
f AS (
    SELECT expectation_id, count(*) AS found_days, max(received_at) AS last_seen
    FROM hits WHERE day IN (SELECT d FROM cal) GROUP BY expectation_id
)
SELECT x.expectation_id, x.pattern, x.mailbox, n.working_days,
       coalesce(f.found_days, 0) AS found_days,
       coalesce(f.found_days, 0) / n.working_days AS rate, f.last_seen
FROM expected_subjects x CROSS JOIN n LEFT JOIN f ON f.expectation_id = x.expectation_id
