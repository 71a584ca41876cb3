"""Changing tables that have a NULL partition."""

from __future__ import annotations

import pytest

from lakeops.operators import mutations
from lakeops.session import scratch_database


@pytest.fixture
def people(spark):
    name = f"{scratch_database(spark, 'null_partitions')}.people"
    rows = spark.createDataFrame([(1, 30, 2023), (2, 40, 2023), (3, 50, None), (4, 60, None)], "id int, age int, year int")
    rows.write.partitionBy("year").format("parquet").saveAsTable(name)
    return name


def content(spark, name):
    return sorted((tuple(r) for r in spark.table(name).select("id", "age", "year").collect()))


def test_update_keeps_the_null_partition(spark, people):
    mutations.update_where(spark, people, {"age": "age + 1"}, "id in (1, 3)")
    assert content(spark, people) == [(1, 31, 2023), (2, 40, 2023), (3, 51, None), (4, 60, None)]


def test_delete_and_retain_keep_rows_of_the_null_partition(spark, people):
    mutations.delete_where(spark, people, "id = 3")
    assert content(spark, people) == [(1, 30, 2023), (2, 40, 2023), (4, 60, None)]
    mutations.retain_where(spark, people, "id = 4 or id = 1")
    assert content(spark, people) == [(1, 30, 2023), (4, 60, None)]


def test_delete_can_empty_the_null_partition(spark, people):
    mutations.delete_where(spark, people, "year is null")
    assert content(spark, people) == [(1, 30, 2023), (2, 40, 2023)]


def test_retype_finds_the_column_in_any_case(spark, people):
    mutations.change_column_type(spark, people, "AGE", "string")
    assert dict(spark.table(people).dtypes)["age"] == "string"
    with pytest.raises(ValueError):
        mutations.change_column_type(spark, people, "height", "string")


def test_merging_by_key_moves_rows_and_leaves_other_partitions(spark):
    name = f"{scratch_database(spark, 'merged')}.t"
    spark.sql(f"CREATE TABLE {name} (id INT, v STRING, part STRING) USING parquet PARTITIONED BY (part)")
    schema = "id int, v string, part string"
    spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, "c", None), (4, "d", "y"), (5, "e", "z")], schema).write.insertInto(name)
    untouched = spark.table(name).where("part = 'y'").select("_metadata.file_path").first()[0]
    changes = spark.createDataFrame([(1, "A", "x"), (3, "C", "x"), (5, "E", None), (6, "F", "new")], schema)
    for _ in range(2):
        mutations.upsert_by_key(spark, name, changes, ["id"])
        assert {tuple(r) for r in spark.table(name).collect()} == {
            (1, "A", "x"), (2, "b", "x"), (3, "C", "x"), (4, "d", "y"), (5, "E", None), (6, "F", "new")
        }
    mutations.delete_by_key(spark, name, spark.createDataFrame([(5,), (6,), (None,)], "id int"), ["id"])
    assert {r.id for r in spark.table(name).collect()} == {1, 2, 3, 4}
    assert spark.table(name).where("part = 'y'").select("_metadata.file_path").first()[0] == untouched
