SELECT * FROM file_events
