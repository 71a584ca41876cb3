SELECT * FROM mail_messages
UNION ALL
SELECT * FROM mail_messages
