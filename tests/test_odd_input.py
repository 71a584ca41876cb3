"""Names with line feeds, CSV fields with line breaks, and many literal rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeops.functions.paths import parent_path
from lakeops.operators import tables
from lakeops.session import scratch_database


def test_parents_of_names_with_line_feeds(spark):
    paths = ["/lake", "/lake/a\nb", "/lake/a\nb/c", "/lake/a\nb/c\n", "/lake/x\n/\n"]
    got = spark.createDataFrame([(p,) for p in paths], "p string").select(parent_path(F.col("p"))).collect()
    assert [r[0] for r in got] == [None, "/lake", "/lake/a\nb", "/lake/a\nb", "/lake/x\n"]


def test_many_literal_rows(spark):
    name = f"{scratch_database(spark, 'literals')}.t"
    tables.create_table(spark, name, "id BIGINT")
    tables.insert_values(spark, name, [(i,) for i in range(tables.INSERT_ROWS + 1)])
    assert spark.table(name).distinct().count() == tables.INSERT_ROWS + 1
