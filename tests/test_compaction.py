"""Compaction of a partitioned table with a NULL partition and repeated rows."""

from __future__ import annotations

import pytest

from lakeops.operators import mutations
from lakeops.session import scratch_database

ROWS = [(1, "a b"), (1, "a b"), (2, "a b"), (3, None), (4, None), (5, "c")]


def appended(spark) -> str:
    name = f"{scratch_database(spark, 'small_files')}.t"
    spark.sql(f"CREATE TABLE {name} (id INT, part STRING) USING parquet PARTITIONED BY (part)")
    for row in ROWS:
        spark.createDataFrame([row], "id int, part string").write.insertInto(name)
    return name


def contents(spark, name):
    return sorted((tuple(r) for r in spark.table(name).collect()), key=str)


def test_each_partition_becomes_one_file_and_stays_so(spark):
    name = appended(spark)
    report = {(r.part, r.n_rows, r.files_before, r.files_after) for r in mutations.compact_partitions(spark, name).collect()}
    assert report == {("a b", 3, 3, 1), (None, 2, 2, 1), ("c", 1, 1, 1)}
    assert contents(spark, name) == sorted(ROWS, key=str)
    files = {r[0] for r in spark.table(name).select("_metadata.file_path").collect()}
    again = {(r.part, r.files_before, r.files_after) for r in mutations.compact_partitions(spark, name).collect()}
    assert again == {("a b", 1, 1), (None, 1, 1), ("c", 1, 1)}
    assert files == {r[0] for r in spark.table(name).select("_metadata.file_path").collect()}
    spark.createDataFrame([(6, "c")], "id int, part string").write.insertInto(name)
    assert contents(spark, name) == sorted([*ROWS, (6, "c")], key=str)


@pytest.mark.parametrize("failing_write", [1, 2])
def test_a_run_that_stops_midway_keeps_every_row(spark, monkeypatch, failing_write):
    name, write, calls = appended(spark), mutations._write_compacted, []

    def stops(*args):
        calls.append(args)
        if len(calls) == failing_write:
            raise OSError("made up: stopped")
        write(*args)

    monkeypatch.setattr(mutations, "_write_compacted", stops)
    with pytest.raises(OSError):
        mutations.compact_partitions(spark, name)
    assert contents(spark, name) == sorted(ROWS, key=str)
    monkeypatch.undo()
    assert {r.files_after for r in mutations.compact_partitions(spark, name).collect()} == {1}
    assert contents(spark, name) == sorted(ROWS, key=str)


def test_changed_rows_are_noticed(spark):
    old = spark.createDataFrame([(1, "a"), (2, "a")], "id int, part string")
    mutations._check_same_rows(old, old.orderBy("id", ascending=False), ["part"])
    with pytest.raises(RuntimeError):
        mutations._check_same_rows(old, spark.createDataFrame([(1, "a"), (1, "a")], "id int, part string"), ["part"])
