"""Reading and writing: Parquet and CSV folders, JDBC tables, ZIP archives."""
