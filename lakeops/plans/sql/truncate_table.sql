SELECT CAST(0 AS BIGINT) AS n_rows, 6 AS n_columns
