SELECT * FROM (VALUES ('ops_a', 'file_events', true), ('ops_a', 'sessions', true), ('ops_b', 'teams', false), ('ops_c', NULL, false)) t(database, table_name, is_current)
