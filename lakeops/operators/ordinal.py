"""Distributed 1-based row numbering in a total order.

``row_number()`` over a window without a partition key pulls every row into one
task. This numbering instead range-partitions on the sort key, sorts within
partitions, tags each row with ``monotonically_increasing_id`` (partition index
in the high bits, position in the low bits), counts rows per partition (a tiny
aggregate) and adds each partition's running offset through a broadcast join.
The tagged rows are checkpointed once, so the counts and the rows come from the
same partitioning, and the data is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeops.session import work_root

_POS_BITS = 33


def with_ordinal(df: DataFrame, order_by: Sequence[Column], name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n following ``order_by`` (ties in an arbitrary but fixed order)."""
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n_parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _POS_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1))
    )
    # Materialize once (to the shared checkpoint folder): the per-partition
    # counts and the rows must come from the very same partitioning.
    work_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-task running sum is the right plan here.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = tagged.join(F.broadcast(offsets), "_part", "left").withColumn(
        name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1
    )
    return out.drop("_mid", "_part", "_pos", "_off")
