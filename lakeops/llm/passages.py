"""Removing passages that an earlier document already has, with suffix automata.

A passage is ``WINDOW_WORDS`` or more consecutive words. The reference of every document is
all documents of a smaller id, which no task could hold, so it is cut into shards by
content: each window of words has an anchor, the word n-gram in it with the least hash, and
equal windows have equal anchors. Windows whose anchor occurs in one text only are left
alone. The others go to the shard of their anchor, document by document; each is streamed
through the suffix automaton of the shard's earlier passages, and then added to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.functions.dims import sized_broadcast
from lakeops.llm.words import Words, mix, split_words, text_slices, word_hashes
from lakeops.session import new_work_dir, work_root

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
# Words that an automaton takes before the next anchor gets a new one.
SHARD_WORDS = 50_000
# An anchor in more texts than this sends each window by itself, by the window's own hash, and
# its documents are dealt to this many groups, whose first documents are then compared.
COMMON_TEXTS = 5_000
COMMON_GROUPS = 64
_PASSAGE = "text_1 long, text_2 long, start long, route long, dealt int, rank long, passage binary"
_NO_ID = (1 << 63) - 1


class SuffixAutomaton:
    """All runs of words of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, follows: dict[bytes, int], link: int) -> int:
        self.next.append(follows)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state reached from ``state`` by ``word``, holding no longer runs than those that end here."""
        there = self.next[state][word]
        if self.length[there] == self.length[state] + 1:
            return there
        copy = self._state(self.length[state] + 1, dict(self.next[there]), self.link[there])
        self.link[there] = copy
        while state >= 0 and self.next[state].get(word) == there:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            state, new = last, self._state(self.length[last] + 1, {}, 0)
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def matching(self, words: list[bytes]) -> Iterator[int]:
        """For each word, the length of the longest run ending there that some added sequence has."""
        follows, link, length = self.next, self.link, self.length
        state = matched = 0
        for word in words:
            while state and word not in follows[state]:
                state = link[state]
                matched = length[state]
            after = follows[state].get(word)
            if after is not None:
                state = after
                matched += 1
            yield matched


def anchored_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: (text, first word, windows, anchor), in the order of the texts."""
    hashes = word_hashes(words)
    size = len(hashes) - WINDOW_WORDS + 1
    if size <= 0:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    grams = np.zeros(len(hashes) - ANCHOR_WORDS + 1, dtype=np.uint64)
    for j in range(ANCHOR_WORDS):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[j : j + len(grams)]
    grams = mix(grams)
    anchors = grams[:size].copy()
    for j in range(1, WINDOW_WORDS - ANCHOR_WORDS + 1):
        np.minimum(anchors, grams[j : j + size], out=anchors)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    whole = text[:size] == text[WINDOW_WORDS - 1 :]
    starts = whole.copy()
    starts[1:] &= ~whole[:-1] | (anchors[1:] != anchors[:-1]) | (text[1:size] != text[: size - 1])
    first = np.flatnonzero(starts)
    windows = np.add.reduceat(whole.astype(np.int64), first) if len(first) else first
    return text[first], first, windows, anchors[first]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_slices(batch.column("text")):
            text, _, _, anchors = anchored_runs(split_words(texts))
            keys = batch.column("text_1").slice(at, len(texts)).to_numpy()[text]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(anchors.view(np.int64))], ["text_1", "anchor"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of repeated anchors, as passages with the route to their shard."""
    for batch in batches:
        for at, texts in text_slices(batch.column("text")):
            words = split_words(texts)
            text, first, windows, anchors = anchored_runs(words)
            bounds = np.searchsorted(text, np.arange(len(texts) + 1))
            rows = batch.slice(at, len(texts))
            found: list[tuple] = []
            for i in range(len(texts)):
                own = slice(bounds[i], bounds[i + 1])
                repeated = rows.column("anchors")[i].values.to_numpy().view(np.uint64)
                common = rows.column("common")[i].values.to_numpy().view(np.uint64)
                chosen = np.isin(anchors[own], repeated)
                key = tuple(rows.column(c)[i].as_py() for c in ("text_1", "text_2", "rank"))
                for start, count, anchor, split in zip(
                    first[own][chosen], windows[own][chosen], anchors[own][chosen], np.isin(anchors[own][chosen], common), strict=True
                ):
                    for a, n in [(start + k, 1) for k in range(count)] if split else [(start, count)]:
                        passage = words.data[words.starts[a] : words.ends[a + n + WINDOW_WORDS - 2]].tobytes()
                        route = hash_words(passage.split()) if split else int(anchor.view(np.int64))
                        dealt = key[0] % COMMON_GROUPS + 1 if split else 0
                        found.append((key[0], key[1], int(a - words.first[i]), route, dealt, key[2], passage))
            if found:
                kinds = [pa.int64()] * 4 + [pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)],
                    ["text_1", "text_2", "start", "route", "dealt", "rank", "passage"],
                )


def hash_words(words: list[bytes]) -> int:
    """A 64-bit hash of a word sequence that is the same in every process."""
    return int(word_hashes(split_words(pa.array([b"\0".join(words)], pa.binary())))[0].view(np.int64))


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of words that lie in windows an earlier document has; rows come by route, group and rank.

    Where the documents of a route are dealt to several groups, a passage that is new to its
    group is passed on (``end`` is NULL), since another group may have it earlier.
    """
    automaton, group, rank, taken = SuffixAutomaton(), None, None, 0
    waiting: list[list[bytes]] = []  # passages of the current document, which must not match themselves
    for batch in batches:
        found: list[tuple] = []
        for text_1, text_2, start, route, dealt, row_rank, passage in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if ((route, dealt), row_rank) != (group, rank):
                if (route, dealt) != group and (dealt or taken > SHARD_WORDS):
                    automaton, taken = SuffixAutomaton(), 0
                else:
                    for words in waiting:
                        automaton.add(words)
                        taken += len(words)
                waiting, group, rank = [], (route, dealt), row_rank
            words = passage.split()
            begin = end = -1
            known = 0
            for i, length in enumerate(automaton.matching(words), start=1):
                if length >= WINDOW_WORDS:
                    known += 1
                    if i - WINDOW_WORDS > end:
                        if end > 0:
                            found.append((text_1, text_2, start + begin, start + end, None, None, None))
                        begin = i - WINDOW_WORDS
                    end = i
            if end > 0:
                found.append((text_1, text_2, start + begin, start + end, None, None, None))
            elif dealt:
                found.append((text_1, text_2, start, None, route, rank, passage))
            if known < len(words) - WINDOW_WORDS + 1:
                waiting.append(words)
        if found:
            kinds = [pa.int64()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)],
                ["text_1", "text_2", "start", "end", "route", "rank", "passage"],
            )


def _covered_spans(passages: DataFrame) -> DataFrame:
    """``_covered`` of all passages, each group in one task."""
    return passages.repartition("route", "dealt").sortWithinPartitions("route", "dealt", "rank").mapInArrow(
        _covered, "text_1 long, text_2 long, start long, end long, route long, rank long, passage binary"
    )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its removed spans."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, copy, spans in zip(*(batch.column(c) for c in ("text", "copy", "spans")), strict=True):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            if copy.as_py() and len(words) >= WINDOW_WORDS:
                words = []
            elif spans.is_valid:
                keep = np.ones(len(words), dtype=bool)
                for span in spans.as_py():
                    keep[span["start"] : span["end"]] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``.

    A word is removed when it lies in a window of WINDOW_WORDS consecutive words that also
    stands in a document with a smaller id; the texts as given decide, not what is left of
    them. ``kept`` has the other words, joined by single spaces.

    NULL and empty texts have no words. Rows of equal id do not remove words from each other.
    Rows with a NULL id count as the last ones. Other columns are ignored.
    """
    work_root(documents.sparkSession)
    text: Column = F.coalesce(documents[text_column], F.lit(""))
    rows = documents.select(
        documents[id_column].cast("long").alias("doc_id"), text.alias("text"),
        F.xxhash64(text).alias("text_1"), F.xxhash64(F.lit("second"), text).alias("text_2"),
    ).withColumn("rank", F.coalesce("doc_id", F.lit(_NO_ID)))
    key = ["text_1", "text_2"]

    anchors = rows.select("text_1", "text").mapInArrow(_anchors, "text_1 long, anchor long")
    shared = anchors.groupBy("anchor").agg(
        F.min("text_1").alias("one"), F.max("text_1").alias("other"), F.count(F.lit(1)).alias("texts")
    ).where("one <> other").select("anchor", (F.col("texts") > COMMON_TEXTS).alias("is_common"))
    repeated = (
        anchors.join(shared, "anchor").groupBy("text_1")
        .agg(F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("is_common"), F.col("anchor"))).alias("common"))
        .checkpoint()
    )
    first = rows.groupBy(*key).agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()

    # One row of each text that has a repeated anchor; the small key tables go to the texts, if they may.
    concerned = first.join(repeated.select("text_1"), "text_1", "left_semi").select(*key, F.col("first").alias("rank"))
    texts = rows.join(sized_broadcast(concerned), [*key, "rank"], "left_semi").select(*key, "rank", "text")
    stored = new_work_dir(documents.sparkSession, "covered_passages")  # a tenth of a checkpoint's size
    _covered_spans(texts.join(repeated, "text_1").mapInArrow(_passages, _PASSAGE)).write.parquet(stored)
    found = documents.sparkSession.read.parquet(stored)
    new_to_group = found.where("end is null").select("text_1", "text_2", "start", "route", F.lit(0).alias("dealt"), "rank", "passage")
    spans = (
        found.union(_covered_spans(new_to_group)).where("end is not null").groupBy(*key)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    changed = first.join(spans, key, "left").where("copies > 1 or spans is not null").select(*key, "first", "spans").checkpoint()
    return (
        rows.join(sized_broadcast(changed), key, "left")
        .select("doc_id", "text", F.coalesce(F.col("rank") > F.col("first"), F.lit(False)).alias("copy"), "spans")
        .mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept string")
    )
