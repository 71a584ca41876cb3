SELECT m.* FROM mail_messages m
WHERE CAST(m.received_at AS DATE) IN (SELECT d FROM calendar_dates WHERE kind = 'run' AND d IS NOT NULL)
