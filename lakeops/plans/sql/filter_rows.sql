SELECT * FROM file_events WHERE action = 'write' AND ts >= TIMESTAMP '2024-06-01 00:00:00' AND denied = true
