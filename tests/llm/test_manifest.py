"""The dataset manifest on small made-up rows, against a plain recursive one."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeops.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string"  # leaf: a clashing name


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(digests):
    """(top, siblings of each leaf level by level)."""
    held, siblings = [[i] for i in range(len(digests))], defaultdict(str)
    while len(digests) > 1:
        above, owners = [], []
        for at in range(0, len(digests), 16):
            run = digests[at : at + 16]
            for k in range(len(run)):
                for i in held[at + k]:
                    siblings[i] += "".join(run[:k] + run[k + 1 :])
            above.append(sha(*run))
            owners.append([i for part in held[at : at + 16] for i in part])
        digests, held = above, owners
    return digests[0], siblings


def brute_force(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append(((-1 << 63) if r[0] is None else r[0], leaf(r)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = [climb([d for _, d in sorted(groups[s])]) for s in order]
    root, upper = climb([t for t, _ in tops])
    return Counter(
        (None if i == -1 << 63 else i, d, top, root, sha(below[k] + upper[g]))
        for g, (s, (top, below)) in enumerate(zip(order, tops, strict=True)) for k, (i, d) in enumerate(sorted(groups[s]))
    )


def made_up_rows():
    rows = [(i, f"s{i % 3}", "en", 3, f"é {i}" * (i % 4), "x") for i in range(40)] + [(i, "hot", None, None, None, "x") for i in range(300)]
    rows += [(5, "hot", None, None, None, "x"), (5, "hot", None, None, None, "x"), (None, None, None, None, "", "x"), (None, "", "", 0, "-", "x")]
    rows += [(1, "\U0001f600", "en", 1, "a" * 200_000, "x"), (1, "�", "en", 1, "b", "x")]  # order by UTF-8 bytes
    return rows + [(i, f"host{i}", "de", 1, "Text", "x") for i in range(20)]


def test_manifest_equals_brute_force(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(7)
    changed = F.lit("0" * 64)
    found = manifest.dataset_manifest(frame, carried={"other": changed})
    found = found.select(
        "doc_id", "leaf", "subroot", "root", manifest.siblings_digest(F.col("proof")).alias("siblings"),
        manifest.folded_root(F.col("leaf"), F.col("proof")).alias("own"), manifest.folded_root(F.col("other"), F.col("proof")).alias("other"),
    ).collect()
    assert Counter(tuple(r)[:5] for r in found) == brute_force(rows)
    assert all(r.own == r.root != r.other for r in found)


@pytest.mark.parametrize("n", [0, 1, 16, 17])
def test_small_tables(spark, n):
    rows = [(i, "s", "en", 1, "t", "x") for i in range(n)]
    found = manifest.dataset_manifest(spark.createDataFrame(rows, SCHEMA))
    found = found.select("doc_id", "leaf", "subroot", "root", manifest.siblings_digest(F.col("proof"))).collect()
    assert Counter(map(tuple, found)) == (brute_force(rows) if rows else Counter())
