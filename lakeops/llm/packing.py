"""Packing tokenized documents into sequences of a fixed length, best-fit decreasing."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lakeops.llm.tokens import END_OF_DOCUMENT, token_ids, vocabulary_path
from lakeops.session import small_text_batches

SEQUENCE_TOKENS = 2048
# Pieces whose sizes a task holds before it packs them.
PACKED_AT_ONCE = 200_000

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
_COLUMNS = [part.split()[0] for part in PIECES.split(", ")]


class OpenWindows:
    """Windows with room left, in a segment tree over their remaining capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any_open = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that some window has."""
        node = length + self.leaves
        while not self.any_open[node]:
            while node & 1:  # a right child: everything above it in this subtree is done
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any_open[2 * node] else 2 * node + 1
        return node - self.leaves

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = room + self.leaves
        while node and not self.any_open[node]:
            self.any_open[node] = 1
            node >>= 1

    def take(self, room: int) -> int:
        window = self.windows[room].pop()
        node = room + self.leaves
        if not self.windows[room]:
            self.any_open[node] = 0
            while node > 1 and not self.any_open[node ^ 1]:
                node >>= 1
                self.any_open[node] = 0
        return window


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(window, offset) of each piece, and the number of windows; no piece is longer than a window."""
    window, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    still_open = OpenWindows(capacity)
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        room = still_open.tightest(length)
        if room is None:
            room, window[i], used = capacity, used, used + 1
        else:
            window[i] = still_open.take(room)
        offset[i] = capacity - room
        if room > length:
            still_open.add(room - length, int(window[i]))
    return window, offset, used


def _pack(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            columns = [*zip(*pieces, strict=True)]
            window, offset, used = best_fit_decreasing(np.array(columns[2]), capacity)
            pieces.clear()
            columns += [window + sequence, offset]
            sequence += used
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _COLUMNS)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = np.array([*token_ids(text.as_py(), path), END_OF_DOCUMENT], dtype="<u4")
                doc_id = doc_id.as_py()
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    pieces.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
                if len(pieces) >= PACKED_AT_ONCE:
                    yield packed()
        if pieces:
            yield packed()

    return run


def pack_documents(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    capacity: int = SEQUENCE_TOKENS, vocabulary_folder: str | None = None,
) -> DataFrame:
    """Where each piece of each document goes in sequences of at most ``capacity`` tokens.

    A document's tokens end with an end-of-document token. Documents longer than a sequence
    are first cut into full ones; what is left of them, and all shorter documents, are packed
    from the longest to the shortest, each into the fullest sequence that still has room.
    Every task packs the documents of its own partition, so nothing is shuffled; at most its
    last sequences stay partly filled.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. NULL and empty texts are a single
    end-of-document token; repeated rows are packed each for itself; other columns are
    ignored; an empty table gives an empty result.
    """
    path = vocabulary_path(vocabulary_folder)
    small_text_batches(documents.sparkSession)
    return documents.select(
        documents[id_column].cast("long").alias("doc_id"), documents[text_column].alias("text")
    ).mapInArrow(_pack(path, capacity), PIECES)
