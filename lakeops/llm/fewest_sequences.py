"""Packing all documents together into as few sequences as possible.

Only the number of pieces of each length matters for how they are packed, and there are no more
lengths than a sequence has tokens. So the packing itself is planned from one small table of
counts, at any size of the corpus. First, sets of pieces that no other set can beat are fixed
for good (dominance after Martello and Toth); what they leave is packed best-fit decreasing.
Pieces of equal length are then numbered in parallel, and the number tells each its place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeops.functions.dims import sized_broadcast
from lakeops.llm.tokens import token_ids, vocabulary_path
from lakeops.session import work_root

SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2
_CUT = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"
_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

# A sequence as lengths and how often each occurs, and the number of such sequences.
Pattern = tuple[dict[int, int], int]


def _largest(left: list[int], most: int, taken: tuple[int, ...] = ()) -> int:
    """The greatest length up to ``most`` that is left besides the ``taken`` pieces, or 0."""
    return next((x for x in range(most, 0, -1) if left[x] > taken.count(x)), 0)


def dominant_set(left: list[int], length: int, capacity: int) -> tuple[int, ...] | None:
    """A set with ``length`` that is at least as good as every other one with it, or None if unproven.

    It is if the others' pieces can be split so that each part fits in the place of one of its
    own. Then some best packing holds the set. ``left`` counts the pieces of each length.
    """
    room = capacity - length
    first = _largest(left, room, (length,))
    if first in (0, room):
        return (length, first)[: 1 + bool(first)]
    smallest: list[int] = []
    for x in range(1, room + 1):
        smallest += [x] * min(left[x] - (x == length), 3)
        if len(smallest) >= 3:
            break
    if len(smallest) < 2 or smallest[0] + smallest[1] > room:
        return length, first  # no second piece fits beside another
    if len(smallest) > 2 and sum(smallest[:3]) <= room:
        return None
    second = _largest(left, room - first, (length, first))
    for a in range(first, 0, -1):
        if left[a] > (a == length):
            b = _largest(left, min(a, room - a), (length, a))
            if b > second and a + b > first:
                return None
    return (length, first, second)[: 2 + bool(second)]


def fix_dominant_sets(left: list[int], capacity: int) -> list[Pattern]:
    """Take dominant sets out of ``left`` until none can be proven."""
    fixed: list[Pattern] = []
    while True:
        before = len(fixed)
        for length in range(capacity, 0, -1):
            while left[length] and (chosen := dominant_set(left, length, capacity)):
                need = Counter(chosen)
                times = min(left[x] // k for x, k in need.items())
                for x, k in need.items():
                    left[x] -= k * times
                fixed.append((dict(need), times))
        if len(fixed) == before:
            return fixed


def best_fit_patterns(left: list[int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing of whole lengths at once: like sequences are kept together."""
    still_open: dict[int, list[Pattern]] = {capacity: []}
    for length in range(capacity, 0, -1):
        count = left[length]
        while count:
            room = min((r for r, patterns in still_open.items() if r >= length and patterns), default=capacity)
            pattern, times = still_open[room].pop() if still_open.get(room) else ({}, count)
            each = room // length
            full = min(times, count // each)
            rest = min(count - full * each, each - 1) if full < times else 0  # one more sequence takes fewer
            for share, number in ((each, full), (rest, 1)):
                if share and number:
                    still_open.setdefault(room - share * length, []).append((pattern | {length: share}, number))
            unused = times - full - bool(rest)
            if pattern and unused:
                still_open[room].append((pattern, unused))
            count -= full * each + rest
    return [p for patterns in still_open.values() for p in patterns]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold ``counts`` pieces of each length in as few sequences as found."""
    left = [0] * (capacity + 1)
    for length, count in counts.items():
        left[length] = count
    return fix_dominant_sets(left, capacity) + best_fit_patterns(left, capacity)


def _cut(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*token_ids(text.as_py(), path), END_OF_DOCUMENT], dtype="<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(end - capacity, 0)
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end]), task, seen[end - start]))
                    seen[end - start] += 1
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, r, strict=True)) for r in rows], _SCHEMA)

    return run


_SCHEMA = pa.schema([(c.split()[0], pa.int32() if c.endswith("int") else pa.int64()) for c in _CUT.split(", ")])


def _places(plan: list[Pattern], capacity: int) -> np.ndarray:
    """(key of length and first number, sequence, pieces a sequence, offset) for each length of each pattern."""
    rows, taken, sequence = [], Counter(), 0
    for pattern, times in plan:
        offset = 0
        for length, each in pattern.items():
            rows.append(((length << 48) + taken[length], sequence, each, offset))
            taken[length] += each * times
            offset += length * each
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack_tightly(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    capacity: int = SEQUENCE_TOKENS, vocabulary_folder: str | None = None,
) -> DataFrame:
    """Where each piece of each document goes in as few sequences of ``capacity`` tokens as can be found.

    A document's tokens end with an end-of-document token. Only longer documents are cut, into full
    pieces of which the first may be shorter. One row per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit integers), ``sequence_id`` and ``offset`` in the sequence.

    NULL and empty texts are a single end-of-document token; repeated rows and ids are packed
    each for itself; other columns are ignored; an empty table gives an empty result.
    """
    work_root(documents.sparkSession)
    path = vocabulary_path(vocabulary_folder)
    texts = documents.select(documents[id_column].cast("long").alias("doc_id"), documents[text_column].alias("text"))
    pieces = texts.mapInArrow(_cut(path, capacity), _CUT).checkpoint()  # numbers hold only for this run of the tasks

    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces")).checkpoint()
    totals = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = _places(plan_sequences(totals, capacity), capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            first, sequence, each, offset = places[np.searchsorted(places[:, 0], (length << 48) + rank, "right") - 1].T
            at = rank - (first & ((1 << 48) - 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + at // each), pa.array(offset + at % each * length)],
                [part.split()[0] for part in _PLACED.split(", ")],
            )

    numbered = pieces.join(sized_broadcast(before), ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("rank")
    )
    return numbered.mapInArrow(place, _PLACED)
