"""Hot-key handling: heavy hitters are found from a sample and salted joins give
exactly the rows of a plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeops.functions.dims import hot_keys, salted_join


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    # One key holds a third of the rows, as a very hot path would.
    big = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("k"),
        F.col("id"),
    )
    small = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i) for i in range(0, 997, 2)], "key string, v int")
    hot = hot_keys(big, "k", sample=0.5, min_rows=1000)
    assert hot == ["hot"]
    assert hot_keys(big, "k") == []  # far below the row count where splitting pays off
    for how in ("left", "inner"):
        salted = salted_join(big, small, "k", "key", how, hot=hot).select("k", "id", "v")
        plain = big.join(small, big["k"] == small["key"], how).select("k", "id", "v")
        assert sorted(salted.collect()) == sorted(plain.collect())
    plan = salted_join(big, small, "k", "key", hot=hot)._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan


def test_no_hot_key_means_plain_join(spark):
    big = spark.range(1000).select((F.col("id") % 500).cast("string").alias("k"))
    assert hot_keys(big, "k", sample=0.5, min_rows=0) == []


def test_broadcast_only_under_the_row_bound(spark):
    from lakeops.functions.dims import sized_broadcast

    small = spark.range(10)
    big = spark.range(100_000)
    hinted = big.join(sized_broadcast(small, max_rows=10), "id")._jdf.queryExecution().optimizedPlan().toString()
    plain = big.join(sized_broadcast(small, max_rows=9), "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in hinted.lower() and "strategy=broadcast" in hinted.replace(" ", "").lower()
    assert "strategy=broadcast" not in plain.replace(" ", "").lower()
