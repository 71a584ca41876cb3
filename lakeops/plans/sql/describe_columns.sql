SELECT * FROM (VALUES ('id', 'bigint', true, false, 1), ('name', 'string', true, false, 2), ('age', 'int', true, false, 3),
    ('salary', 'double', true, false, 4), ('created_date', 'date', true, false, 5), ('year', 'int', true, true, 6),
    ('month', 'int', true, true, 7)) t(col_name, data_type, nullable, is_partition, position)
