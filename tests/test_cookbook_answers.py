"""Table, scan and report operators on small made-up rows with written-out answers."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeops.operators import calendars, catalog, checks, mutations, relational, tables
from lakeops.session import scratch_database

SCHEMA = "id int, name string, month int"
ROWS = [(1, "Zoë", 1), (1, "Zoë", 1), (2, None, 2), (3, " x ", None)]


@pytest.fixture
def people(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture
def table(spark, people):
    name = f"{scratch_database(spark, 'answers')}.people"
    tables.create_partitioned_table(spark, name, SCHEMA, ["month"])
    tables.insert_dynamic_partitions(people, name)
    return name


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_columns_keep_their_order_and_repeats(people):
    assert rows(relational.project(people, ["month", "id"])) == [(1, 1), (1, 1), (2, 2), (None, 3)]


def test_partitioned_table_takes_rows_in_every_way(spark, table, people):
    assert [(c.name, c.isPartition) for c in spark.catalog.listColumns(table)] == [("id", False), ("name", False), ("month", True)]
    assert rows(tables.scan_table(spark, table)) == rows(tables.scan_table(spark, table, sql=True)) == sorted(ROWS, key=str)
    tables.insert_static_partition(spark.createDataFrame([(9, "s")], "id int, name string"), table, {"month": 2})
    assert rows(tables.scan_partition(spark, table, {"month": 2})) == [(2, None, 2), (9, "s", 2)]
    tables.insert_select(people, table, "id = 1")
    assert spark.table(table).where("id = 1").count() == 4
    tables.insert_dynamic_partitions(spark.createDataFrame([(5, "n", 12)], SCHEMA), table)
    mutations.drop_partition(spark, table, {"month": 1})
    mutations.drop_partition(spark, table, {"month": 7})
    assert rows(spark.table(table)) == [(2, None, 2), (3, " x ", None), (5, "n", 12), (9, "s", 2)]


def test_inventory_lists_empty_databases_and_leaves_missing_ones_out(spark, table):
    full, empty = table.split(".")[0], scratch_database(spark, "empty")
    assert rows(catalog.catalog_inventory(spark, [full, empty, "no_such_database"])) == sorted(
        [(full, "people", False), (empty, None, False)], key=str
    )


def test_reports_of_a_check_log(spark):
    # A made-up run whose third line was sent twice.
    at = dt.datetime(2024, 1, 1)
    lines = [
        (1, 1, "open", "Database Access", " pass"), (1, 2, "make", "Create Permissions", "Fail"), (1, 3, "fill", "Write Permissions", "FAIL "),
        (1, 3, "fill", "Write Permissions", "FAIL "), (1, 4, "fill", "Write Permissions", "warning"), (1, 5, "make", "Create Permissions", "FAIL"),
    ]
    log = spark.createDataFrame(
        [(run, seq, name, category, "x", status, None, "", at) for run, seq, name, category, status in lines],
        "run_id long, seq long, name string, category string, operation string, status string, message string, details string, ts timestamp_ntz",
    )
    assert rows(checks.check_status_pivot(log)) == [
        (1, "Create Permissions", 0, 2, 0), (1, "Database Access", 1, 0, 0), (1, "Write Permissions", 0, 1, 1),
    ]
    assert rows(checks.check_failed_categories(log)) == [(1, "Create Permissions", 2, 2, 1), (1, "Write Permissions", 1, 3, 2)]


def test_rows_on_the_fifth_working_day(spark):
    holidays = spark.createDataFrame([(dt.date(2024, 3, 4),)], "d date")  # a Monday: the fifth working day moves to the 8th
    days = [dt.datetime(2024, 3, 7, 12), dt.datetime(2024, 3, 8, 23, 59), dt.datetime(2024, 4, 5), None]
    facts = spark.createDataFrame([(i, day) for i, day in enumerate(days)], "id int, at timestamp_ntz")
    assert rows(calendars.on_business_day(facts, "at", holidays)) == [
        (1, days[1], dt.date(2024, 3, 8)), (2, days[2], dt.date(2024, 4, 5)),
    ]
