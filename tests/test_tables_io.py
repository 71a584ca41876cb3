"""Table writers, staged rewrites, catalog reports and CSV round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeops.operators import catalog, mutations, tables
from lakeops.session import new_work_dir, scratch_database

PEOPLE = "id long, name string, age int, salary double, created_date date, year int, month int"


def people(spark):
    rows = [
        (1, "Ann", 30, 50000.0, dt.date(2024, 1, 1), 2024, 1),
        (2, "Bo", 25, 45000.0, dt.date(2024, 1, 2), 2024, 1),
        (3, "Cy", 35, 60000.0, dt.date(2024, 1, 3), 2024, 2),
        (4, "Di", None, 52000.0, dt.date(2024, 1, 4), 2024, 2),
        (5, "Ed", 20, None, dt.date(2024, 1, 5), 2024, 3),
        (5, "Ed", 20, None, dt.date(2024, 1, 5), 2024, 3),
    ]
    return spark.createDataFrame(rows, PEOPLE)


def stored(spark, partitioned=True):
    db = scratch_database(spark, "t")
    name = f"{db}.people"
    tables.save_as_table(people(spark), name, ("year", "month") if partitioned else ())
    return name


def test_update_leaves_null_condition_rows_and_keeps_type(spark):
    name = stored(spark)
    mutations.update_where(spark, name, {"salary": F.col("salary") * 1.1}, F.col("age") > 30)
    got = {(r.id, r.salary) for r in spark.table(name).collect()}
    assert any(i == 3 and abs(s - 66000.0) < 1e-6 for i, s in got)
    assert (4, 52000.0) in got and (5, None) in got and (1, 50000.0) in got
    assert dict(spark.table(name).dtypes)["salary"] == "double"
    assert spark.table(name).count() == 6


def test_all_assignments_see_old_values(spark):
    name = stored(spark, partitioned=False)
    mutations.update_where(spark, name, {"age": F.col("age") + 1, "salary": F.col("age") * 1000.0})
    row = spark.table(name).where("id = 1").first()
    assert row.age == 31 and row.salary == 30000.0


def test_retain_and_delete_differ_on_null_and_drop_emptied_partitions(spark):
    keep = stored(spark)
    mutations.retain_where(spark, keep, F.col("age") >= 25)
    assert sorted(r.id for r in spark.table(keep).collect()) == [1, 2, 3]
    assert [r.spec for r in catalog.list_partitions(spark, keep).collect()] == ["year=2024/month=1", "year=2024/month=2"]
    drop = stored(spark)
    mutations.delete_where(spark, drop, F.col("age") < 25)
    assert sorted(r.id for r in spark.table(drop).collect()) == [1, 2, 3, 4]
    assert "year=2024/month=3" not in [r.spec for r in catalog.list_partitions(spark, drop).collect()]


def test_rename_and_retype_keep_rows_and_refuse_bad_changes(spark):
    name = stored(spark)
    with pytest.raises(ValueError):
        mutations.rename_column(spark, name, "salary", "AGE")
    mutations.rename_column(spark, name, "salary", "base_salary")
    assert spark.table(name).columns[3] == "base_salary" and spark.table(name).count() == 6
    mutations.change_column_type(spark, name, "age", "bigint")
    assert dict(spark.table(name).dtypes)["age"] == "bigint"
    assert catalog.describe_columns(spark, name).where("is_partition").count() == 2
    spark.sql(f"INSERT INTO {name} SELECT 9, 'Zed', 3000000000, 1.0, DATE'2024-01-09', 2024, 1")
    with pytest.raises(Exception):
        mutations.change_column_type(spark, name, "age", "int")
    assert spark.table(name).count() == 7


def test_overwrite_keeps_definition_and_wipes_other_partitions(spark):
    name = stored(spark)
    tables.overwrite_rows(people(spark).where("age >= 35"), name)
    assert [r.id for r in spark.table(name).collect()] == [3]
    assert catalog.describe_columns(spark, name).where("is_partition").count() == 2


def test_append_by_position_refuses_unsafe_casts(spark):
    db = scratch_database(spark, "append")
    name = f"{db}.t"
    tables.create_table(spark, name, "a BIGINT, b STRING")
    tables.append_rows(spark.createDataFrame([(1, "x")], "c1 int, c2 string"), name)
    with pytest.raises(Exception):
        tables.append_rows(spark.createDataFrame([("not a number", "x")], "c1 string, c2 string"), name)
    assert spark.table(name).count() == 1


def test_insert_values_binds_text_dates_and_now(spark):
    db = scratch_database(spark, "values")
    name = f"{db}.t"
    tables.create_table(spark, name, "id BIGINT, pattern STRING, added_on DATE, at TIMESTAMP")
    now = dt.datetime(2024, 2, 5, 8, 0)
    tables.insert_values(spark, name, [(1, "100% it's_ok ", "2024-02-05", tables.NOW)], now=now)
    row = spark.table(name).first()
    assert row.pattern == "100% it's_ok " and row.added_on == dt.date(2024, 2, 5) and row.at == now


def test_drop_database_needs_cascade(spark):
    db = scratch_database(spark, "dropdb")
    tables.save_as_table(people(spark), f"{db}.p")
    with pytest.raises(Exception):
        mutations.drop_database(spark, db)
    assert spark.catalog.databaseExists(db)
    mutations.drop_database(spark, db, cascade=True)
    assert not spark.catalog.databaseExists(db)


def test_truncate_refused_on_external_table(spark):
    path = new_work_dir(spark, "ext")
    people(spark).write.parquet(path)
    db = scratch_database(spark, "ext")
    tables.create_external_table(spark, f"{db}.ext", path)
    with pytest.raises(Exception):
        mutations.truncate_table(spark, f"{db}.ext")
    assert spark.read.parquet(path).count() == 6


def test_upsert_is_idempotent(spark):
    name = stored(spark, partitioned=False)
    changes = spark.createDataFrame([(1, "Ann", 31, 1.0, dt.date(2024, 1, 1), 2024, 1), (-7, "New", 40, 2.0, None, 2024, 5)], PEOPLE)
    mutations.upsert_by_key(spark, name, changes, ["id"])
    once = sorted(spark.table(name).collect())
    mutations.upsert_by_key(spark, name, changes, ["id"])
    assert sorted(spark.table(name).collect()) == once
    assert {r.id: r.age for r in once}[1] == 31 and -7 in {r.id for r in once}


def test_failed_overwrite_leaves_the_table_untouched(spark, monkeypatch):
    name = stored(spark)
    before = sorted(spark.table(name).collect())

    def boom(*_args, **_kwargs):
        raise RuntimeError("injected failure")

    monkeypatch.setattr(mutations, "_with_overwrite_mode", boom)
    with pytest.raises(RuntimeError, match="injected"):
        mutations.update_where(spark, name, {"salary": F.col("salary") * 2}, F.col("age") > 0)
    assert sorted(spark.table(name).collect()) == before


def test_failed_schema_change_keeps_the_staged_rows(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    name = stored(spark)
    before = sorted(tuple(r) for r in spark.table(name).collect())

    def boom(*_args, **_kwargs):
        raise RuntimeError("injected failure")

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", boom)
    with pytest.raises(RuntimeError) as info:
        mutations.rename_column(spark, name, "salary", "base_salary")
    staged_path = str(info.value).split("kept in ")[-1]
    recovered = spark.read.parquet(staged_path)
    assert sorted(tuple(r) for r in recovered.select(*spark.createDataFrame([], PEOPLE).columns[:3], "base_salary", "created_date", "year", "month").collect()) == before
