"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every document.

The trees are evaluated by time-forward processing. A queue holds digests that wait for the
node they are sent to, ordered by that node's label (level, tree, place). Each pass delivers
the lowest level to its nodes, whose own digests go back into the queue for their parents.
The queue is a table, so Spark sorts, spills and spreads it, and it shrinks sixteenfold with
each pass. A sweep in reverse order then hands each node's proof down to its children.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.functions.dims import lookup_join
from lakeops.operators.ordinal import with_ordinal
from lakeops.session import work_root

FANOUT = 16


def digest_of(*values: Column) -> Column:
    """SHA-256 of values, each written as its UTF-8 byte count, a colon and itself, or as '-' if NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    runs = F.filter(F.split(proof, ","), lambda run: run != "")
    return F.aggregate(runs, leaf, lambda digest, run: F.sha2(F.replace(run, F.lit("*"), digest), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf's own run up to the root."""
    return F.sha2(F.translate(proof, "*,", ""), 256)


def _levels(nodes: int) -> int:
    """How many levels lie above ``nodes`` leaves."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def _forward(queue: DataFrame, levels: int) -> list[DataFrame]:
    """The runs of each level, lowest first: tree, place, nodes, digest and their children.

    ``queue`` has tree, place (from 0), nodes (in the tree at this level), digest and row.
    """
    passes = []
    no_row = F.lit(None).cast(queue.schema["row"].dataType)
    for _ in range(levels):
        runs = (
            queue.where("nodes > 1")
            .groupBy("tree", F.expr(f"place div {FANOUT}").alias("place"), F.ceil(F.col("nodes") / FANOUT).alias("nodes"))
            .agg(F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "digest", "row"))).alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children.digest", ""), 256))
            .checkpoint()
        )
        passes.append(runs)
        queue = runs.select("tree", "place", "nodes", "digest", no_row.alias("row"))
    return passes


def _reverse(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Tree, place, digest, row and what its top hands down to every leaf of trees with two or more.

    ``tops`` has tree, levels, and ``above``: the top's own subroot and proof.
    """
    known = None
    for level in range(len(passes), 0, -1):
        ends = tops.where(F.col("levels") == level).select("tree", F.lit(0).cast("long").alias("place"), "above")
        known = ends if known is None else known.select("tree", "place", "above").union(ends)
        runs = passes[level - 1].select("tree", "place", "children").join(known, ["tree", "place"])
        opened = runs.select("tree", "children.digest", "above", F.posexplode("children").alias("i", "child"))
        run = F.concat(
            F.array_join(F.slice("digest", F.lit(1), F.col("i")), ""), F.lit("*"),
            F.array_join(F.slice("digest", F.col("i") + 2, F.lit(FANOUT)), ""),
        )
        proof = F.concat_ws(",", run, F.when(F.col("above.proof") != "", F.col("above.proof")))
        known = opened.select(
            "tree", F.col("child.at").alias("place"), "child.digest", "child.row",
            F.struct("above.subroot", proof.alias("proof")).alias("above"),
        )
    return known


def dataset_manifest(
    documents: DataFrame, id_column: str = "doc_id", group_column: str = "source",
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), carried: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per document: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` and the ``carried`` columns.

    A leaf is the digest of the document's ``columns``. The leaves of each group, ordered by id,
    are hashed in runs of sixteen, and so are the results, until one digest is left, the
    group's ``subroot``; the subroots, ordered by group, give the ``root`` in the same way. A
    ``proof`` lists the leaf's run, its parent's run and so on up to the root, joined by commas;
    a star marks the place of the digest that it proves. ``carried`` names small columns
    to be kept beside the leaf, such as digests of copies that are to be verified.

    NULL is a group and an id of its own, before all others. Rows of equal id are ordered by
    their leaves, so equal rows have interchangeable proofs. Empty and very long texts are
    hashed as any others; further columns are ignored. An empty table has no rows and no root.
    """
    spark = documents.sparkSession
    work_root(spark)
    extra = F.struct(F.lit(0).alias("_"), *(c.alias(name) for name, c in (carried or {}).items()))
    group = documents[group_column].cast("string")
    leaves = documents.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),  # text that keeps the groups' order
        F.struct(documents[id_column].alias("id"), extra.alias("carried")).alias("row"),
        digest_of(*(documents[c] for c in columns)).alias("digest"),
    ).checkpoint()
    pieces = max(leaves.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = with_ordinal(leaves, [F.col("tree"), F.col("row.id"), F.col("digest")], "ordinal", pieces)
    groups = placed.groupBy("tree").agg(F.min("ordinal").alias("first"), F.count(F.lit(1)).alias("nodes")).checkpoint()
    most, trees = groups.agg(F.coalesce(F.max("nodes"), F.lit(0)), F.count(F.lit(1))).first()

    sized = lookup_join(placed, groups.withColumnRenamed("tree", "of"), "tree", "of", "inner")
    queue = sized.select("tree", (F.col("ordinal") - F.col("first")).alias("place"), "nodes", "digest", "row")
    passes = _forward(queue, _levels(most))

    lone = queue.where("nodes = 1")
    ends = lone.select("tree", F.lit(0).alias("levels"), "digest")
    for level, runs in enumerate(passes, 1):
        ends = ends.union(runs.where("nodes = 1").select("tree", F.lit(level), "digest"))
    subroots = with_ordinal(ends, [F.col("tree")], "ordinal").select(
        F.lit("").alias("tree"), (F.col("ordinal") - 1).alias("place"), F.lit(trees).alias("nodes"), "digest",
        F.struct("tree", "levels").alias("row"),
    ).checkpoint()
    upper = _forward(subroots, _levels(trees))
    root = (upper[-1] if upper else subroots).select("digest").first()
    start = spark.range(1).select(
        F.lit("").alias("tree"), F.lit(len(upper)).alias("levels"),
        F.struct(F.lit("").alias("subroot"), F.lit("").alias("proof")).alias("above"),
    )
    tops = _reverse(upper, start) if upper else subroots.withColumn("above", F.struct(F.lit("").alias("subroot"), F.lit("").alias("proof")))
    tops = tops.select("row.*", F.struct(F.col("digest").alias("subroot"), "above.proof").alias("above")).checkpoint()

    proved = lone.select("tree", "digest", "row").join(tops.select("tree", "above"), "tree").select("digest", "row", "above")
    if passes:
        proved = proved.union(_reverse(passes, tops).select("digest", "row", "above"))
    return proved.select(
        F.col("row.id").alias("doc_id"), F.col("digest").alias("leaf"), "above.subroot",
        F.lit(root[0] if root else None).cast("string").alias("root"), "above.proof",
        *(F.col("row.carried")[name].alias(name) for name in carried or {}),
    )
