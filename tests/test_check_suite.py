"""The permission check suite: twenty passing steps, counts in the details, gating,
and existing tables left alone."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from lakeops.operators import checks
from lakeops.plans import warehouse_jobs
from lakeops.plans.check_suite import run_check_suite
from lakeops.session import scratch_database, unique_name

PEOPLE = "id long, name string, age int, salary double, created_date date, year int, month int"


def dataset(spark):
    rows = [(i, f"p{i}", 20 + i, 1000.0 * i, dt.date(2024, 1, i), 2024, 1 + i % 2) for i in range(1, 6)]
    return spark.createDataFrame(rows + rows[:1], PEOPLE)


def test_full_run_passes_in_order(spark):
    db = unique_name("suite")
    log = run_check_suite(spark, dataset(spark), db, 7)
    rows = sorted(log.collect(), key=lambda r: r.seq)
    assert [r.seq for r in rows] == list(range(1, 21))
    assert all(r.status == "PASS" for r in rows) and {r.run_id for r in rows} == {7}
    cats = [r.category for r in rows]
    assert [cats.count(c) for c, _, _ in checks.CHECK_CATEGORIES] == [3, 3, 3, 4, 3, 4]
    assert cats == sorted(cats, key=[c for c, _, _ in checks.CHECK_CATEGORIES].index)
    details = {r.name: r.details for r in rows}
    assert details["insert_rows"] == "rows=6" and details["truncate_table"] == "rows=0"
    assert all(a.ts <= b.ts for a, b in zip(rows, rows[1:]))
    assert spark.sql(f"SHOW TABLES IN {db}").count() == 0
    checklist = checks.check_checklist(log).collect()
    assert {r.status for r in checklist} == {"PASS"}


def test_existing_database_fails_the_gate_and_ends_the_run(spark):
    db = scratch_database(spark, "taken")
    spark.createDataFrame([(1,)], "x int").write.format("parquet").saveAsTable(f"{db}.keep_me")
    log = run_check_suite(spark, dataset(spark), db, 1).collect()
    assert len(log) == 1 and log[0].status == "FAIL" and log[0].category == "Database Access"
    assert spark.table(f"{db}.keep_me").count() == 1


def test_existing_database_mode_keeps_other_tables(spark):
    db = scratch_database(spark, "real")
    spark.createDataFrame([(1,)], "x int").write.format("parquet").saveAsTable(f"{db}.keep_me")
    log = run_check_suite(spark, dataset(spark), db, 2, create_database=False).collect()
    assert len(log) == 20 and all(r.status == "PASS" for r in log)
    assert [t.name for t in spark.catalog.listTables(db)] == ["keep_me"]


def test_failed_first_step_skips_the_rest_of_its_category(spark, monkeypatch):
    from lakeops.operators import tables

    def refuse(*_args, **_kwargs):
        raise PermissionError("CREATE refused")  # made up for the test: a session without create rights

    monkeypatch.setattr(tables, "create_table", refuse)
    db = unique_name("suite_denied")
    rows = sorted(run_check_suite(spark, dataset(spark), db, 3).collect(), key=lambda r: r.seq)
    by_cat = {}
    for r in rows:
        by_cat.setdefault(r.category, []).append((r.name, r.status))
    assert by_cat["Database Access"] == [("list_databases", "PASS"), ("use_database", "PASS"), ("list_tables", "PASS")]
    assert by_cat["Create Permissions"] == [("create_table", "FAIL")]
    assert by_cat["Write Permissions"] == [("insert_rows", "FAIL")]
    assert by_cat["Read Permissions"] == [("select_count", "FAIL")]
    assert by_cat["Update Permissions"] == [("overwrite_table", "FAIL")]
    assert by_cat["Delete Permissions"] == [("truncate_table", "FAIL")]
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    assert spark.sql(f"SHOW TABLES IN {db}").count() == 0
    summary = checks.run_summary(checks.log_frame(spark, [tuple(r) for r in rows])).first()
    assert summary.verdict == "FAIL" and summary.failed == 5


def test_published_reports_store_only_the_columns_they_use(spark, tmp_path, monkeypatch):
    at = dt.datetime(2024, 3, 1, 8)
    lines = [  # made up, with a repeated line, unknown and missing values
        (1, 1, "Database Access", " pass "), (1, 1, "Database Access", " pass "), (1, 2, "Read Permissions", "Fail"), (1, 3, None, "FAIL"),
        (2, 1, "Read Permissions", None), (2, 2, "", "odd"), (None, 1, "Write Permissions", "WARNING"), (None, None, "Write Permissions", "fail"),
    ]
    rows = [(run, seq, "n", category, "o", status, None, "d", at + dt.timedelta(minutes=seq or 0)) for run, seq, category, status in lines]
    spark.createDataFrame(rows, checks.log_schema().replace("TIMESTAMP", "TIMESTAMP_NTZ")).write.parquet(f"{tmp_path}/check_log.parquet")
    stored, checkpoint = [], type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda self, *a: stored.append(self.columns) or checkpoint(self, *a))
    summary = warehouse_jobs.check_report_publish(spark, str(tmp_path))
    assert stored == [["run_id", "seq", "category", "status", "ts"]]
    tables = summary.inputFiles()[0].rsplit("/", 2)[0]
    log = spark.read.parquet(f"{tmp_path}/check_log.parquet")
    for table, report in {
        "check_summary": checks.run_summary, "category_status": checks.check_status_pivot,
        "manager_checklist": checks.check_checklist, "failed_categories": checks.check_failed_categories,
    }.items():
        assert Counter(map(str, spark.read.parquet(f"{tables}/{table}").collect())) == Counter(map(str, report(log).collect()))
