SELECT count(*) AS n FROM file_events
