"""Words and word n-grams of whole Arrow batches at once, as 64-bit hashes.

A word is a run of characters other than the six ASCII white-space characters.
All steps are numpy operations over the text buffer of a batch, so the cost per
word does not depend on Python loops.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled in one go; bounds the working arrays (about 40 bytes per byte of text).
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts: byte ranges in ``data``, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # word index at which each text begins, with the total at the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit integers)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into (first row, rows) of about ``limit`` bytes of text; NULL becomes empty."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def split_words(texts: pa.Array) -> Words:
    """Find the words of a column without NULLs."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(data, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    size = len(words.data)
    powers, inverses = _power_table(_BASE, size + 1), _power_table(_BASE_INVERSE, size + 1)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * powers[:size], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * inverses[words.starts])


def word_grams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` consecutive words of one text, and the word index each begins at.

    A text of fewer than ``n`` words has one gram made of all its words.
    """
    counts = np.diff(first)
    last = np.repeat(first[1:], counts)
    index = np.arange(len(hashes))
    padded = np.concatenate([hashes, np.zeros(n, dtype=np.uint64)])
    grams = np.zeros(len(hashes), dtype=np.uint64)
    for j in range(n):
        term = padded[j : j + len(hashes)]
        grams = grams * np.uint64(_BASE) + np.where(index + j < last, term, np.uint64(0))
    at = np.flatnonzero((index + n <= last) | (index == np.repeat(first[:-1], counts)))
    return mix(grams[at]), at


def sequence_hashes(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each text's whole word sequence; texts of the same words agree in both."""
    powers, inverses = _power_table(_BASE, len(hashes) + 1), _power_table(_BASE_INVERSE, len(hashes) + 1)
    found = []
    for salt in (0, 0x5851F42D4C957F2D):
        sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(mix(hashes ^ np.uint64(salt)) * powers[: len(hashes)], out=sums[1:])
        found.append(mix((sums[first[1:]] - sums[first[:-1]]) * inverses[first[:-1]]))
    return found[0], found[1]
