"""Descriptions and statistics of tables made for the test."""

from __future__ import annotations

from lakeops.operators import catalog
from lakeops.session import scratch_database


def test_details_and_statistics_of_a_partitioned_table(spark):
    name = f"{scratch_database(spark, 'described')}.sales"
    spark.sql(f"CREATE TABLE {name} (id INT, day STRING) USING parquet PARTITIONED BY (day) TBLPROPERTIES ('owner_team' = 'red')")
    spark.createDataFrame([(1, "mon"), (2, "mon"), (3, None)], "id int, day string").write.insertInto(name)
    found = catalog.describe_details(spark, [name]).first()
    assert (found.table_name, found.provider, found.table_type, found.partition_columns) == ("sales", "parquet", "MANAGED", ["day"])
    assert found.properties["owner_team"] == "red" and found.location.endswith("/sales")
    stats = catalog.table_statistics(spark, name).first()
    assert stats.n_rows == 3 and stats.size_bytes > 0
