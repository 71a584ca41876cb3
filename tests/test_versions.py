"""Versioned tables: every change is whole or not there, and every version can be restored."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeops.operators import mutations, versions
from lakeops.session import scratch_database

ROWS = [(1, 40, 10.0, "a+b c%/1", 1), (1, 40, 10.0, "a+b c%/1", 1), (2, 20, 20.0, None, 2), (3, None, None, "y", None), (4, 50, 5.0, "y", 3)]
SCHEMA = "id int, age int, salary double, site string, month int"


def rows_of(spark, name):
    return Counter(map(tuple, spark.table(name).collect()))


@pytest.fixture(params=[(), ("site", "month")], ids=["plain", "partitioned"])
def table(spark, request):
    name = f"{scratch_database(spark, 'versions')}.people"
    versions.create_versioned(spark.createDataFrame(ROWS, SCHEMA), name, request.param, {"keeper": "hr"})
    return name


def test_changes_keep_all_versions(spark, table):
    assert rows_of(spark, table) == Counter(ROWS)
    mutations.update_where(spark, table, {"salary": "salary * 2"}, "age > 30")
    raised = rows_of(spark, table)
    assert raised == Counter([(i, a, s * 2 if (a or 0) > 30 else s, p, m) for i, a, s, p, m in ROWS])
    mutations.add_columns(spark, table, "note string")
    assert all("note" in r.asDict() and r.note is None for r in spark.table(table).collect())
    mutations.delete_where(spark, table, "age < 30")
    mutations.change_column_type(spark, table, "age", "bigint")
    mutations.rename_column(spark, table, "age", "years")
    assert dict(spark.table(table).dtypes)["years"] == "bigint" and spark.table(table).count() == 4
    mutations.truncate_table(spark, table)
    assert spark.table(table).count() == 0
    with pytest.raises(ValueError, match="no version 99"):
        versions.restore_version(spark, table, 99)
    assert versions.restore_version(spark, table, 2) == 8
    assert rows_of(spark, table) == raised and spark.table(table).columns == [c.split()[0] for c in SCHEMA.split(", ")]
    known = [(r.version, r.n_rows, r.is_current) for r in versions.history(spark, table).orderBy("version").collect()]
    assert known == [(n, c, n == 8) for n, c in enumerate([5, 5, 5, 4, 4, 4, 0, 5], 1)]
    versions.restore_version(spark, table, 7)  # the restore can be undone
    assert spark.table(table).count() == 0
    assert versions.table_properties(spark, versions.stored_as(spark, table))["keeper"] == "hr"
    mutations.rename_table(spark, table, f"{table}_old")
    assert spark.table(f"{table}_old").count() == 0
    mutations.drop_table(spark, f"{table}_old")
    assert spark.catalog.listTables(table.split(".")[0]) == []


def test_only_changed_partitions_are_written(spark):
    name = f"{scratch_database(spark, 'versions')}.people"
    versions.create_versioned(spark.createDataFrame(ROWS, SCHEMA), name, ["month"])

    def files():
        stored = spark.table(versions.stored_as(spark, name))
        return {r.month: r.f for r in stored.groupBy("month").agg(F.collect_set("_metadata.file_path").alias("f")).collect()}

    before = files()
    mutations.update_where(spark, name, {"salary": "0"}, "id = 2")
    after = files()
    assert {m for m in before if before[m] != after[m]} == {2}
    mutations.upsert_by_key(spark, name, spark.createDataFrame([(2, 1, 1.0, "z", 9)], SCHEMA), ["id"])
    assert set(files()) == {1, None, 3, 9}


class Stopped(Exception):
    pass


@pytest.mark.parametrize("change", [
    lambda spark, name: mutations.update_where(spark, name, {"salary": "salary + 1"}, "age > 30"),
    lambda spark, name: mutations.retain_where(spark, name, "age > 30"),
    lambda spark, name: mutations.delete_where(spark, name, "age > 30"),
    lambda spark, name: mutations.rename_column(spark, name, "salary", "pay"),
    lambda spark, name: mutations.change_column_type(spark, name, "age", "bigint"),
    lambda spark, name: versions.restore_version(spark, name, 1),
], ids=["update", "retain", "delete", "rename", "retype", "restore"])
def test_a_run_stopped_at_any_statement_leaves_the_old_table(spark, monkeypatch, change):
    name = f"{scratch_database(spark, 'versions')}.people"
    versions.create_versioned(spark.createDataFrame(ROWS, SCHEMA), name, ["month"])
    mutations.delete_where(spark, name, "id = 4")
    old, schema, run, stop_at = rows_of(spark, name), spark.table(name).schema, type(spark).sql, 0
    while True:  # stop one catalog statement later each time
        stop_at += 1
        seen = 0

        def sql(self, text, *args, **kwargs):
            nonlocal seen
            seen += text.startswith(("CREATE", "ALTER"))
            if seen == stop_at:
                raise Stopped
            return run(self, text, *args, **kwargs)

        with monkeypatch.context() as patched:
            patched.setattr(type(spark), "sql", sql)
            try:
                change(spark, name)
                break
            except Stopped:
                pass
        assert rows_of(spark, name) == old and spark.table(name).schema == schema
    assert stop_at > 3 and (rows_of(spark, name) != old or spark.table(name).schema != schema)
