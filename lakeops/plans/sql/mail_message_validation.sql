SELECT DISTINCT * FROM mail_messages WHERE received_at IS NOT NULL AND subject IS NOT NULL
