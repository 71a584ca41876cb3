SELECT * FROM file_events WHERE denied = true
