"""Near-duplicate documents by Jaccard similarity of word n-grams, through a MinHash forest.

Each distinct text has a label in every trie: a few MinHash values, packed into one long so that
the order of labels is the order of the trie, and a node of the trie is a prefix. Texts below
one node are candidates, and each pair of candidates is verified with its exact n-gram sets.

Labels begin at the longest length that promises the wanted recall at the similarity
threshold. How often verified links meet then tells how many never met: if too many are
missing, prefixes are shortened by one value and the pairs that newly meet are verified, until
the data reach the recall too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.functions.dims import sized_broadcast
from lakeops.llm import buckets
from lakeops.llm.words import mix, sequence_hashes, split_words, text_slices, word_grams, word_hashes
from lakeops.session import small_text_batches, work_root

TRIES = 12
LABEL_LENGTH = 8
# Members of a block; two blocks with their n-gram sets fit in a Python worker.
BLOCK_ROWS = 256


def prefix_length(similarity: float, recall: float, tries: int = TRIES, longest: int = LABEL_LENGTH) -> int:
    """The longest prefix at which a pair of this similarity meets in some trie with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - similarity**length) ** tries < recall:
        length -= 1
    return length


def value_bits(length: int) -> int:
    """Bits of each value of a label."""
    return 60 // length


def trie_labels(grams: np.ndarray, first: np.ndarray, length: int, tries: int = TRIES) -> np.ndarray:
    """Label of each text (rows) in each trie (columns), first value in front; texts need at least one gram."""
    rng = np.random.default_rng(20)
    bits = value_bits(length)
    labels = np.zeros((len(first) - 1, tries), dtype=np.uint64)
    for t in range(tries):
        for _ in range(length):
            flip, factor = rng.integers(1, 2**63, 2, dtype=np.uint64)
            least = np.minimum.reduceat((grams ^ flip) * (factor | np.uint64(1)), first[:-1])
            labels[:, t] = labels[:, t] << np.uint64(bits) | mix(least) >> np.uint64(64 - bits)
    return labels.view(np.int64)


def meetings(labels: np.ndarray, pairs: np.ndarray, length: int) -> np.ndarray:
    """How many of ``pairs`` (a matrix) meet in exactly one trie, in exactly two and in any, by prefix length (rows, from 1)."""
    one, other = np.nonzero(np.triu(pairs))
    differ = labels[one] ^ labels[other]
    found = np.zeros((length, 3), dtype=np.int64)
    for kept in range(1, length + 1):
        tries = (differ >> value_bits(length) * (length - kept) == 0).sum(axis=1)
        found[kept - 1] = (tries == 1).sum(), (tries == 2).sum(), (tries > 0).sum()
    return found


def reached_recall(once: int, twice: int, met: int) -> float:
    """The part of all links that met, judged by those that met in one trie only and in two (Chao's estimate)."""
    missing = once * (once - 1) / (2 * (twice + 1))
    return met / (met + missing) if met else 1.0


def _signatures(n: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                words = split_words(texts)
                hashes = word_hashes(words)
                one, two = sequence_hashes(hashes, words.first)
                grams, starts = word_grams(hashes, words.first, n)
                full = words.counts > 0
                keys = np.zeros((len(texts), TRIES), dtype=np.int64)
                if full.any():
                    bounds = np.searchsorted(starts, np.append(words.first[:-1][full], words.first[-1]))
                    keys[full] = trie_labels(grams, bounds, length)
                lists = pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, TRIES, dtype=np.int32), keys.ravel(), mask=pa.array(~full)
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(texts)), batch.column("text_key").slice(at, len(texts)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), lists],
                    ["id", "text_key", "words_1", "words_2", "tries"],
                )

    return run


def _gram_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                words = split_words(texts)
                hashes = word_hashes(words)
                one, _ = sequence_hashes(hashes, words.first)
                grams, starts = word_grams(hashes, words.first, n)
                bounds = np.searchsorted(starts, words.first)
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                rows = batch.slice(at, len(texts))
                own = pa.array(one.view(np.int64) == rows.column("words_1").to_numpy())  # another text under the same id
                yield pa.RecordBatch.from_arrays([rows.column("node"), pa.array(sets, pa.binary())], ["node", "grams"]).filter(own)

    return run


def _verify(similarity: float, length: int, kept: int):
    """Links between texts that meet at prefixes of ``kept`` values, but at no longer ones."""
    bits = value_bits(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in buckets.whole_groups(batches):
            block = group.column("block").to_numpy()
            pairs = buckets.comparable(block)
            labels = group.column("tries").combine_chunks().flatten().to_numpy().reshape(len(block), -1)
            earlier = labels[:, : int(group.column("trie")[0].as_py())] >> bits * (length - kept)
            longer = labels >> bits * (length - kept - 1) if kept < length else labels[:, :0]
            for known in (*earlier.T, *longer.T):  # pairs that meet there are counted there
                pairs &= known[:, None] != known[None, :]
            if not pairs.any():
                continue
            sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in group.column("grams")]
            sizes = np.array([len(s) for s in sets])
            common = buckets.shared_items(sets)
            likeness = common / (sizes[:, None] + sizes[None, :] - common)
            linked = pairs & (likeness >= similarity)
            if linked.any():
                found = buckets.group_result(group.column("node").to_numpy(), group.column("copies").to_numpy(), linked)
                weak = meetings(labels, linked & (likeness < (1 + similarity) / 2), length)
                met = [weak.ravel().tolist()] + [None] * (len(found[0]) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x) for x in found), pa.array(met, pa.list_(pa.int64()))], ["node", "links", "other", "met"]
                )

    return run


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    similarity: float = 0.8, words: int = 5, recall: float = 0.99,
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked when the sets of their ``words``-word n-grams have a Jaccard
    similarity of at least ``similarity``. ``class_id`` is the smallest id reachable over
    links, ``n_links`` the number of other rows linked directly.

    NULL and empty texts have no words and count as copies of each other. A text of fewer
    words than an n-gram has one n-gram of all its words. Rows with equal ids are rows of
    their own; a NULL id stays NULL and a class of such rows alone has a NULL ``class_id``.
    Other columns are ignored. An empty table gives an empty result.
    """
    rows = _classified(documents, id_column, text_column, similarity, words, recall)
    return rows.select(F.col("id").alias("doc_id"), "class_id", "n_links")


def one_of_each_class(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    similarity: float = 0.8, words: int = 5, recall: float = 0.99,
) -> DataFrame:
    """``documents`` with one row of each class of near copies, all columns kept.

    The row of the smallest id stays; rows without id come last, and of several rows with
    this id and one text any stays.
    """
    rank = F.coalesce(documents[id_column].cast("long"), F.lit((1 << 63) - 1))
    keyed = documents.select(F.struct("*").alias("document"), rank.alias("rank"), _text_key(documents[text_column]).alias("text_key"))
    rows = _classified(documents, id_column, text_column, similarity, words, recall).select(
        "component", F.coalesce("id", F.lit((1 << 63) - 1)).alias("rank"), "text_key"
    )
    rows = rows.groupBy("component", "rank", "text_key").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    kept = rows.groupBy("component").agg(F.min(F.struct("rank", "text_key")).alias("kept"))
    judged = rows.join(kept, "component").withColumn("stays", F.struct("rank", "text_key") == F.col("kept"))
    key = ["rank", "text_key"]
    repeated = judged.where("stays and rows > 1").select(*key).checkpoint()
    others = judged.where("not stays").select(*key).union(repeated)
    single = keyed.join(sized_broadcast(others), key, "left_anti").select("document.*")
    if repeated.isEmpty():
        return single
    return single.union(keyed.join(sized_broadcast(repeated), key, "left_semi").dropDuplicates(key).select("document.*"))


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _classified(documents: DataFrame, id_column: str, text_column: str, similarity: float, words: int, recall: float) -> DataFrame:
    """``id`` and ``text_key`` of every row, with its ``component``, ``class_id`` and ``n_links``."""
    work_root(documents.sparkSession)
    small_text_batches(documents.sparkSession)
    texts = documents.select(documents[id_column].cast("long").alias("id"), documents[text_column].alias("text"))
    texts = texts.withColumn("text_key", _text_key(F.col("text")))
    length = prefix_length(similarity, recall)
    rows = texts.mapInArrow(
        _signatures(words, length), "id long, text_key long, words_1 long, words_2 long, tries array<long>"
    ).checkpoint()
    distinct = (
        rows.groupBy("words_1", "words_2")
        .agg(
            F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("tries").alias("tries"),
            F.min(F.struct(F.coalesce("id", F.lit((1 << 63) - 1)), "text_key"))["text_key"].alias("first_key"),
        )
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    linked = _linked(texts, distinct, similarity, words, length, length)
    kept = length
    while kept > 1 and _recall(linked, kept) < recall:
        kept -= 1
        linked = linked.union(_linked(texts, distinct, similarity, words, length, kept))
    return buckets.with_classes(rows.drop("tries"), ["words_1", "words_2"], distinct, linked)


def _linked(texts: DataFrame, distinct: DataFrame, similarity: float, words: int, length: int, kept: int) -> DataFrame:
    """Links between distinct texts whose longest common prefix in any trie has ``kept`` values."""
    bits = value_bits(length)
    labels = distinct.select("node", F.posexplode("tries").alias("trie", "label"))
    members = labels.select("node", "trie", F.xxhash64("trie", F.shiftright("label", bits * (length - kept))).alias("bucket"))
    if kept < length:  # only where the trie branches do texts newly meet
        below = F.shiftright("label", bits * (length - kept - 1))
        branches = labels.select(F.xxhash64("trie", F.shiftright("label", bits * (length - kept))).alias("bucket"), below.alias("below"))
        branches = branches.groupBy("bucket").agg(F.min("below").alias("low"), F.max("below").alias("high")).where("low <> high")
        members = members.join(branches.select("bucket"), "bucket", "left_semi").select("node", "trie", "bucket")
    members = buckets.crowded_buckets(members, "trie").checkpoint()

    wanted = distinct.join(members.select("node").distinct(), "node", "left_semi")
    sets = (
        texts.join(
            wanted.select("first_id", "first_key", "words_1", "node"),
            texts["id"].eqNullSafe(F.col("first_id")) & (texts["text_key"] == F.col("first_key")),
        )
        .select("node", "words_1", "text")
        .mapInArrow(_gram_sets(words), "node long, grams binary")
        .dropDuplicates(["node"])
    )
    return (
        buckets.deal_blocks(members, BLOCK_ROWS)
        .join(wanted.select("node", "copies", "tries").join(sets, "node"), "node")
        .repartition(*buckets.GROUP)
        .sortWithinPartitions(*buckets.GROUP)
        .mapInArrow(_verify(similarity, length, kept), "node long, links long, other long, met array<long>")
        .checkpoint()
    )


def _recall(linked: DataFrame, kept: int) -> float:
    """Recall among the weaker half of the links, which meet least often, at prefixes of ``kept`` values."""
    at = 3 * (kept - 1)
    sums = linked.where("met is not null").agg(*(F.sum(F.col("met")[at + i]) for i in range(3))).first()
    return reached_recall(*(x or 0 for x in sums))
