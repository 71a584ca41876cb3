"""Near-duplicate embeddings by cosine similarity, through spherical-cap filters.

A filter is a direction; a vector passes it when it lies in the cap around it. Directions
come from random product codes: the space is rotated and cut into parts, each part has a
few codewords, and every combination of codewords is a direction. A vector's filters are
found by list decoding, part by part, dropping combinations that can no longer reach the
cap. Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm import buckets
from lakeops.session import work_root

PARTS, CODEWORDS, ROTATIONS = 2, 32, 44
# Made-up pairs at exactly the wanted similarity, and how many of them may pass no common filter.
PROBES, PROBES_MISSED = 1_000, 1
BLOCK_ROWS = 512
_DECODE_ROWS = 2_000


@lru_cache(maxsize=4)
def _codes(dimensions: int) -> list[tuple[np.ndarray, list[np.ndarray]]]:
    """For each rotation, the rotation matrix and the codewords of each part."""
    rng = np.random.default_rng(10)
    found = []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
        parts = [rng.standard_normal((CODEWORDS, len(p))) for p in np.array_split(np.arange(dimensions), PARTS)]
        parts = [c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-300) / np.sqrt(PARTS) for c in parts]
        found.append((turn, [np.unique(c, axis=0) for c in parts]))  # a part of one dimension has two codewords
    return found


def _scores(units: np.ndarray, turn: np.ndarray, codewords: list[np.ndarray]) -> list[np.ndarray]:
    """Each part's share of the inner products with the directions."""
    return [part @ words.T for part, words in zip(np.array_split(units @ turn, PARTS, axis=1), codewords, strict=True)]


@lru_cache(maxsize=16)
def cap_height(dimensions: int, similarity: float) -> float:
    """The height at which pairs of the wanted similarity still share a filter, in any number of dimensions.

    It is measured on random pairs: closer pairs share one more often.
    """
    rng = np.random.default_rng(11)
    one = unit_vectors(rng.standard_normal((PROBES, dimensions)))
    apart = rng.standard_normal((PROBES, dimensions))
    apart -= (apart * one).sum(axis=1, keepdims=True) * one
    apart /= np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-9)
    other = unit_vectors(similarity * one + np.sqrt(max(0.0, 1 - similarity**2)) * apart)
    shared = np.full(PROBES, -1.0)
    for turn, codewords in _codes(dimensions):
        totals = [a[:, :, None] + b[:, None, :] for a, b in (_scores(v, turn, codewords) for v in (one, other))]
        shared = np.maximum(shared, np.minimum(*totals).max(axis=(1, 2)))
    return float(np.sort(shared)[PROBES_MISSED]) - 1e-9


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow; rows are not zero."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def passed_filters(units: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) for every filter that each unit vector passes."""
    height = cap_height(units.shape[1], similarity)
    rows, filters = [], []
    for r, (turn, codewords) in enumerate(_codes(units.shape[1])):
        scores = _scores(units, turn, codewords)
        rest = np.cumsum([s.max(axis=1) for s in scores][::-1], axis=0)[::-1]
        row, total, code = np.arange(len(units)), np.zeros(len(units)), np.zeros(len(units), dtype=np.int64)
        for i, score in enumerate(scores):
            totals = total[:, None] + score[row]
            still = rest[i + 1][row] if i + 1 < PARTS else np.zeros(len(row))
            at, word = np.nonzero(totals + still[:, None] >= height)
            row, total, code = row[at], totals[at, word], code[at] * CODEWORDS + word
        rows.append(row)
        filters.append(code + r * CODEWORDS**PARTS)
    return np.concatenate(rows), np.concatenate(filters)


def _decode(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _DECODE_ROWS):
                part = batch.slice(at, _DECODE_ROWS)
                lengths = part.column("size").to_numpy()
                for size in np.unique(lengths):
                    same = part.filter(pa.array(lengths == size))
                    vectors = same.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                    row, passed = passed_filters(unit_vectors(vectors), similarity)
                    order = np.lexsort((passed, row))
                    offsets = np.searchsorted(row[order], np.arange(same.num_rows + 1)).astype(np.int32)
                    filters = pa.ListArray.from_arrays(offsets, passed[order].astype(np.int32))
                    yield pa.RecordBatch.from_arrays([same.column("node"), filters], ["node", "filters"])

    return run


def _verify(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in buckets.whole_groups(batches):
            vectors = group.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            units = unit_vectors(vectors.reshape(group.num_rows, -1))
            linked = units @ units.T >= similarity
            linked &= buckets.comparable(group.column("block").to_numpy())
            if not linked.any():
                continue
            this = group.column("filter")[0].as_py()
            earlier = [f[f < this] for f in (x.values.to_numpy() for x in group.column("filters"))]
            linked &= buckets.shared_items(earlier) == 0  # pairs that share an earlier filter are counted there
            if linked.any():
                found = buckets.group_result(group.column("node").to_numpy(), group.column("copies").to_numpy(), linked)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "links", "other"])

    return run


def near_embeddings(
    embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    label_column: str = "label", similarity: float = 0.93,
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal label are linked when their cosine, in double precision, is at least
    ``similarity``. ``component_id`` is the smallest id reachable over links; ``kept`` marks
    the vector that has it.

    Vectors that are NULL, empty or all zero, or hold NULL or non-finite components, and
    vectors with a NULL label link with nothing; so do vectors of different lengths. Repeated
    rows are vectors of their own. Other columns are ignored.
    """
    work_root(embeddings.sparkSession)
    vector, label = embeddings[vector_column], embeddings[label_column]
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(
        embeddings[id_column].cast("long").alias("id"), vector.alias("vector"), F.size(vector).alias("size"),
        F.when(label.isNotNull() & finite, F.xxhash64(label, vector)).alias("value_1"),
        F.when(label.isNotNull() & finite, F.xxhash64(F.lit("second"), vector, label)).alias("value_2"),
        label.alias("label"),
    )
    distinct = (
        rows.where("value_1 is not null").groupBy("value_1", "value_2")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
             *(F.first(c).alias(c) for c in ("label", "size", "vector")))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    passed = distinct.select("node", "size", "vector").mapInArrow(_decode(similarity), "node long, filters array<int>").checkpoint()
    members = distinct.select("node", "label", "size").join(passed, "node").select(
        "node", "label", "size", F.explode("filters").alias("filter")
    )
    members = members.select("node", "filter", F.xxhash64("label", "size", "filter").alias("bucket"))
    linked = (
        buckets.deal_blocks(buckets.crowded_buckets(members, "filter"), BLOCK_ROWS)
        .join(distinct.select("node", "copies", "vector").join(passed, "node"), "node")
        .repartition(*buckets.GROUP)
        .sortWithinPartitions(*buckets.GROUP)
        .mapInArrow(_verify(similarity), "node long, links long, other long")
        .checkpoint()
    )
    found = buckets.with_classes(rows.select("id", "value_1", "value_2"), ["value_1", "value_2"], distinct, linked)
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("class_id").alias("component_id"),
        F.coalesce(F.col("id") == F.col("class_id"), F.lit(False)).alias("kept"),
    )
