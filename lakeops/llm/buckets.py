"""Comparing the members of candidate buckets with each other, without emitting pairs.

Bucket members are dealt to tasks as rows. A crowded bucket is cut into blocks, and each
pair of blocks becomes a group of its own, so no task ever holds more than two blocks.
A group reports one row per member: how many other rows it is linked to, and a member of
its group that it is connected with. The links of a group of near copies are thus counted,
never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.llm.components import connected_components

GROUP = ("bucket", "low_block", "high_block")
# Cells of an incidence matrix that are multiplied at once.
_CELLS = 8_000_000


def crowded_buckets(memberships: DataFrame, order: str) -> DataFrame:
    """Memberships (node, ``order``, bucket) worth comparing, with the bucket's size.

    Buckets of one member are dropped. Of several buckets with exactly the same members,
    a node keeps the first by ``order``: the others hold no new pairs.
    """
    sizes = memberships.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("node")).alias("members_hash")
    )
    kept = memberships.join(sizes.where("members > 1"), "bucket")
    return (
        kept.groupBy("node", "members", "members_hash")
        .agg(F.min(F.struct(order, "bucket")).alias("chosen"))
        .select("node", "members", f"chosen.{order}", "chosen.bucket")
    )


def deal_blocks(memberships: DataFrame, block_rows: int) -> DataFrame:
    """Copy each member to every pair of blocks that its block takes part in."""
    blocks: Column = F.ceil(F.col("members") / block_rows).cast("int")
    dealt = memberships.withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))
    )
    return dealt.withColumn("low_block", F.least("block", "other")).withColumn(
        "high_block", F.greatest("block", "other")
    ).drop("other", "members")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...] = GROUP) -> Iterator[pa.Table]:
    """The consecutive groups of a sorted partition, one table each."""
    held: list[pa.Table] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table.column(k).to_numpy() for k in keys]
        change = np.zeros(table.num_rows, dtype=bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(change), table.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            key = tuple(c[a] for c in columns)
            if held and key != held_key:
                yield pa.concat_tables(held)
                held = []
            held_key = key
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held)


def comparable(block: np.ndarray) -> np.ndarray:
    """Which pairs of a group are its own: across its two blocks, or all within its one block."""
    across = block[:, None] != block[None, :]
    return across if across.any() else ~np.eye(len(block), dtype=bool)


def connected_to(linked: np.ndarray) -> np.ndarray:
    """For each member, the first member that it reaches over links."""
    label = np.arange(len(linked))
    while True:
        reached = np.minimum(label, np.where(linked, label[None, :], len(label)).min(axis=1))
        reached = reached[reached]
        if (reached == label).all():
            return label
        label = reached


def group_result(node: np.ndarray, copies: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, links, connected node) of the members that have links."""
    some = linked.any(axis=1)
    return node[some], (linked @ copies)[some], node[connected_to(linked)][some]


def shared_items(sets: list[np.ndarray]) -> np.ndarray:
    """Number of items that each two sets (sorted, without repeats) have in common."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    if n == 2:
        common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[sizes[0], common], [common, sizes[1]]])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    often = times > 1
    kept = often[column]
    row, column = row[kept], (np.cumsum(often) - 1)[column[kept]]
    common = np.zeros((n, n))
    width = max(1, _CELLS // n)
    for a in range(0, int(often.sum()), width):
        here = (column >= a) & (column < a + width)
        has = np.zeros((n, min(width, int(often.sum()) - a)), dtype=np.float32)
        has[row[here], column[here] - a] = 1
        common += has @ has.T
    return common


def with_classes(rows: DataFrame, keys: list[str], distinct: DataFrame, linked: DataFrame) -> DataFrame:
    """Add ``component``, ``class_id`` and ``n_links`` to ``rows`` from the links between their distinct values.

    ``distinct`` has node, first_id and copies for each value of ``keys``; ``linked`` has
    node, links and a connected other node. Rows without a value link with nothing.
    """
    classes = connected_components(linked.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    values = (
        distinct.select(*keys, "node", "first_id", "copies").join(classes, "node", "left").join(links, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    smallest = values.groupBy("component").agg(F.min("first_id").alias("class_id"))
    values = values.join(smallest, "component").select(
        *keys, "component", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        rows.join(values, keys, "left")
        .withColumn("class_id", F.coalesce("class_id", "id"))
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
    )
