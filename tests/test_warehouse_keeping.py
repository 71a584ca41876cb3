"""Dated histories, CSV feeds and database transfers on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from lakeops.operators import feeds, history, tables, transfer
from lakeops.session import new_work_dir, scratch_database, unique_name

PEOPLE = "id int, name string, salary double"


def series(extracts):
    """Each row's unbroken series of extracts, found one extract after another."""
    days, found, running = sorted(extracts), set(), {}
    for day in days:
        for row in set(running) - set(extracts[day]):
            found.add((*row, running.pop(row), day))
        for row in extracts[day]:
            running.setdefault(row, day)
    return found | {(*row, start, None) for row, start in running.items()}


def test_history_does_not_depend_on_the_order_of_loading(spark):
    rng = random.Random(4)
    people = [(i, name, pay) for i in (1, 2, None) for name in ("a", None) for pay in (1.0, None)]
    extracts = {dt.date(2024, 1, d): [p for p in people if rng.random() < 0.6] for d in range(1, 7)}
    extracts[dt.date(2024, 1, 4)] = []
    for _ in range(2):
        name = f"{scratch_database(spark, 'history')}.people"
        history.create_history(spark, name, spark.createDataFrame([], PEOPLE).schema)
        order = rng.sample(sorted(extracts), len(extracts))
        for k, day in enumerate(order, 1):
            assert history.load_extract(spark, name, spark.createDataFrame(extracts[day] * 2, PEOPLE), day)
            if k % 3 == 0:
                assert set(map(tuple, spark.table(name).collect())) == series({d: extracts[d] for d in order[:k]})
        assert not history.load_extract(spark, name, spark.createDataFrame([], PEOPLE), order[0])
        day = dt.date(2024, 1, 3)
        assert Counter(map(tuple, history.as_of(spark, name, day).collect())) == Counter(extracts[day])


def test_feed_takes_new_columns_and_sets_bad_rows_aside(spark, tmp_path):
    name = f"{scratch_database(spark, 'feed')}.people"
    feeds.create_feed(spark, name, spark.createDataFrame([], "id int, name string, born date").schema)
    texts = {
        "one.csv": 'id,name,born\n1," Ann ""A"" ",2001-02-03\n1,"",\nx,"bad id",2001-02-30\n',
        "copy.csv": 'id,name,born\n1," Ann ""A"" ",2001-02-03\n1,"",\nx,"bad id",2001-02-30\n',
        "two.csv": 'Site,NAME,ID\nS1,"two\nlines",2\n',
    }
    for file, text in texts.items():
        (tmp_path / file).write_text(text)
    loaded = [feeds.load_delivery(spark, name, str(tmp_path / file), file) for file in [*texts, *texts]]
    assert loaded == [True, False, True, False, False, False]
    rows = feeds.feed_rows(spark, name)
    assert rows.columns == ["id", "name", "born", "Site"]
    assert Counter(map(tuple, rows.collect())) == Counter(
        [(1, ' Ann "A" ', dt.date(2001, 2, 3), None), (1, "", None, None), (2, "two\nlines", None, "S1")]
    )
    (bad,) = feeds.quarantined(spark, name).collect()
    assert bad.delivery == "one.csv" and bad.reason == "id: not int: x; born: not date: 2001-02-30" and "bad id" in bad.line


def test_transfer_keeps_tables_and_refuses_a_damaged_export(spark):
    old, export = scratch_database(spark, "old"), new_work_dir(spark, "export")
    rows = spark.createDataFrame([(1, None, "a/b", 7), (1, None, "a/b", 7), (None, [b"x"], None, 8)], "id int, parts array<binary>, kind string, month int")
    tables.save_as_table(rows, f"{old}.parted", ["kind", "month"])
    tables.save_as_table(rows.where("id is null and month = 1"), f"{old}.nothing")
    tables.create_table(spark, f"{old}.reports", "note STRING")
    outside = new_work_dir(spark, "outside")
    rows.write.partitionBy("month").parquet(outside)
    tables.create_external_table(spark, f"{old}.outside", outside)
    spark.sql(f"MSCK REPAIR TABLE {old}.outside")
    transfer.export_database(spark, old, export)
    new = unique_name("new")
    report = transfer.rebuild_database(spark, export, new, new_work_dir(spark, new))
    assert {tuple(r) for r in report.collect()} == {
        ("parted", "MANAGED", "kind,month", 2, 3), ("nothing", "MANAGED", None, 0, 0), ("reports", "MANAGED", None, 0, 0),
        ("outside", "EXTERNAL", "month", 2, 3),
    }
    for name in ("parted", "outside"):
        assert spark.table(f"{new}.{name}").schema == spark.table(f"{old}.{name}").schema
        assert Counter(map(str, spark.table(f"{new}.{name}").collect())) == Counter(map(str, spark.table(f"{old}.{name}").collect()))
    # An additional file with made-up rows alters the export.
    rows.limit(1).write.mode("append").parquet(f"{export}/tables/parted")
    refused = unique_name("refused")
    with pytest.raises(ValueError, match="parted is not as it was written"):
        transfer.rebuild_database(spark, export, refused, new_work_dir(spark, refused))
    assert not spark.catalog.databaseExists(refused)


def test_export_takes_totals_without_reading_its_files_again(spark, monkeypatch):
    old, export = scratch_database(spark, "once"), new_work_dir(spark, "export")
    rows = spark.createDataFrame([(1, None), (1, None), (None, "a"), (2, "")], "id int, note string")
    tables.save_as_table(rows, f"{old}.notes")
    tables.save_as_table(rows.where("id > 2"), f"{old}.nothing")
    read, parquet = [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths, **kw: read.extend(paths) or parquet(self, *paths, **kw))
    transfer.export_database(spark, old, export)
    assert read == []
    stored = {d.table_name: (d.n_rows, d.content) for d in spark.read.parquet(f"{export}/definitions").collect()}
    assert stored == {t: transfer._content(spark.read.parquet(f"{export}/tables/{t}")) for t in ("notes", "nothing")}
    assert stored["notes"][0] == 4 and stored["nothing"] == (0, "0")
