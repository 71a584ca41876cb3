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
days AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(x))
SELECT x.expectation_id, x.pattern, x.mailbox, days.day, h.received_at,
       CASE WHEN h.received_at IS NOT NULL THEN 'Found' ELSE 'Not Found' END AS status
FROM expected_subjects x CROSS JOIN days
LEFT JOIN hits h ON h.expectation_id = x.expectation_id AND h.day = days.day
