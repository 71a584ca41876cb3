SELECT CAST(row_number() OVER (ORDER BY received_at DESC, message_id DESC) AS INTEGER) AS position, *
FROM mail_messages
WHERE mailbox = 'Ops Reporting Desk'
  AND received_at >= TIMESTAMP '2024-06-10 00:00:00' AND received_at < TIMESTAMP '2024-06-11 00:00:00'
