SELECT * FROM (VALUES ('managed', false, false), ('partitioned', false, false), ('external', false, true)) t(table_kind, table_exists, data_remains)
