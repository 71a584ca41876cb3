SELECT * FROM (VALUES ('id', 'bigint', 1, false), ('name', 'string', 2, false), ('age', 'int', 3, false),
    ('salary', 'double', 4, false), ('created_date', 'date', 5, false), ('year', 'int', 6, true),
    ('month', 'int', 7, true)) t(col_name, data_type, position, is_partition)
