SELECT * FROM (VALUES ('plain', false, true), ('cascade', true, false)) t(attempt, succeeded, database_exists)
