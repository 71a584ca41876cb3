"""Projections, filters, counts, aggregates and previews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeops.operators import relational


def rows(spark):
    return spark.createDataFrame(
        [(1, 30, 100.0), (2, None, 200.0), (3, 40, None), (3, 40, None)], "id long, age int, salary double"
    )


def test_filter_as_text_or_column(spark):
    df = rows(spark)
    a = relational.filter_rows(df, "age >= 30 AND salary > 50").collect()
    b = relational.filter_rows(df, (F.col("age") >= 30) & (F.col("salary") > 50)).collect()
    assert a == b and [r.id for r in a] == [1]


def test_global_aggregate_forms(spark):
    df = rows(spark)
    out = relational.global_aggregate(df, {"n": F.count(F.lit(1)), "avg_age": F.avg("age"), "s": F.sum("salary")}).first()
    assert (out.n, out.avg_age, out.s) == (4, 110 / 3, 300.0)
    by_name = relational.global_aggregate(df, {"salary": "max", "age": "min"}).first()
    assert (by_name.max_salary, by_name.min_age) == (200.0, 30)
    empty = relational.global_aggregate(df.limit(0), {"n": F.count(F.lit(1)), "s": F.sum("salary")}).first()
    assert (empty.n, empty.s) == (0, None)
    assert relational.count_rows(df).first().n == 4


def test_preview_is_repeatable_and_ranked(spark):
    df = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1 + i % 3) if i % 4 else None) for i in range(10)], "message_id long, received_at timestamp_ntz"
    )
    order = [F.col("received_at").desc_nulls_last(), F.col("message_id").desc()]
    top = relational.preview(df, 4, order, rank_col="rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4]
    assert [r.message_id for r in top] == [5, 2, 7, 1]
