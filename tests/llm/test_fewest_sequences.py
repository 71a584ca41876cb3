"""Packing into the fewest sequences on small made-up rows, against exact optima and an unchanged tokenizer."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from lakeops.llm import fewest_sequences, packing


@lru_cache(maxsize=None)
def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences, by trying every set with the longest piece."""
    if not lengths:
        return 0
    found, seen = len(lengths), set()

    def extend(chosen, rest, room):
        nonlocal found
        if rest not in seen:
            seen.add(rest)
            found = min(found, 1 + fewest(rest, capacity))
        for i, x in enumerate(rest):
            if x <= room and (i == 0 or rest[i - 1] != x) and (not chosen or x <= chosen):
                extend(x, rest[:i] + rest[i + 1 :], room - x)

    extend(0, lengths[1:], capacity - lengths[0])
    return found


def test_fixed_sets_keep_the_optimum():
    rng = random.Random(5)
    for _ in range(300):
        capacity = rng.randrange(8, 31)
        lengths = tuple(sorted((rng.randrange(rng.choice((1, capacity // 4 + 1)), capacity + 1) for _ in range(9)), reverse=True))
        left = [0, *(lengths.count(x) for x in range(1, capacity + 1))]
        fixed = fewest_sequences.fix_dominant_sets(left, capacity)
        rest = tuple(x for x in range(capacity, 0, -1) for _ in range(left[x]))
        assert fewest(lengths, capacity) == sum(t for _, t in fixed) + fewest(rest, capacity), (lengths, capacity)


def test_patterns_hold_every_piece_as_plain_best_fit():
    rng = np.random.default_rng(4)
    for capacity in (10, 64, 100):
        lengths = rng.integers(1, capacity + 1, 700) // rng.choice([1, 3], 700)
        lengths = lengths[lengths > 0]
        counts = Counter(lengths.tolist())
        left = [counts[x] for x in range(capacity + 1)]
        patterns = fewest_sequences.best_fit_patterns(left, capacity)
        assert sum(t for _, t in patterns) == packing.best_fit_decreasing(lengths, capacity)[2]
        for found in (patterns, fewest_sequences.plan_sequences(counts, capacity)):
            held = Counter()
            for pattern, times in found:
                assert sum(x * k for x, k in pattern.items()) <= capacity
                held.update({x: k * times for x, k in pattern.items()})
            assert held == counts


def test_every_token_is_packed_once(spark):
    rng = random.Random(6)
    texts = ["", None, "a<|endoftext|> b", " " * 1_200_000, "word " * 1023, "word " * 1024, "é 漢字 " * 3000]
    texts += [" ".join(rng.choices(["alpha", "beta", "ж", "12"], k=rng.randrange(1, 900))) for _ in range(150)] * 2
    rows = [(i % 290 if i % 50 else None, t, "x") for i, t in enumerate(texts)]  # NULL and repeated ids
    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for i, text, _ in rows:
        ids = np.array([*reader.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        first = len(ids) % 1024 or 1024
        for piece, end in enumerate(range(first, len(ids) + 1, 1024)):
            start = max(0, end - 1024)
            want[i, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
    frame = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    pieces = fewest_sequences.pack_tightly(frame).collect()
    assert Counter(tuple(p)[:5] for p in pieces) == want
    ends = defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    plain = packing.best_fit_decreasing(np.array([p.length for p in pieces]), 1024)[2]
    assert max(ends.values()) <= 1024 and len(ends) <= plain
    assert fewest_sequences.pack_tightly(frame.limit(0)).count() == 0
