SELECT CAST(row_number() OVER (ORDER BY received_at DESC NULLS LAST, message_id DESC) AS INTEGER) AS rank, *
FROM mail_messages ORDER BY received_at DESC NULLS LAST, message_id DESC LIMIT 100
