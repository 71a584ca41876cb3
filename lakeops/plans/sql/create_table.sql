SELECT * FROM (VALUES ('id', 'bigint', 1, 0), ('name', 'string', 2, 0), ('age', 'int', 3, 0),
    ('salary', 'double', 4, 0), ('created_date', 'date', 5, 0), ('year', 'int', 6, 0),
    ('month', 'int', 7, 0)) t(col_name, data_type, position, row_count)
