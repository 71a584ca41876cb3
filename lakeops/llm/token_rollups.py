"""Token totals by source, language and tokenizer version, kept up to date from changes.

Every batch of changes is reduced to signed sums, which become part of the totals by a small
commit entry written last. The first finished attempt of a batch counts for good; later ones
change nothing. Old batches can be merged, so that reading the totals stays cheap.
"""

from __future__ import annotations

import time
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.tokens import token_ids, vocabulary_path
from lakeops.session import path_kind

GROUPS = ("source", "lang", "tokenizer")
_SUMS = "source string, lang string, tokenizer string, documents long, tokens long"
_COMMIT = "batch string, attempt string, at long, merged array<string>"


def token_count(text: Column, vocabulary_folder: str | None = None) -> Column:
    """Number of byte-level BPE tokens of a text; NULL counts as empty."""
    path = vocabulary_path(vocabulary_folder)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array((len(token_ids(t.as_py(), path)) for t in texts), pa.int64())

    return count(text)


def signed_changes(changes: DataFrame) -> DataFrame:
    """Sums of ``changes`` by group: ``documents`` and ``tokens`` added, or taken away if negative.

    A change has source, lang, tokenizer, tokens_before and tokens_after. An insert has no
    ``tokens_before`` (NULL), a delete no ``tokens_after``, a revised count has both. NULL
    sources, languages and versions are groups of their own.
    """
    before, after = F.col("tokens_before"), F.col("tokens_after")
    return changes.groupBy(*GROUPS).agg(
        F.sum(after.isNotNull().cast("long") - before.isNotNull().cast("long")).alias("documents"),
        F.sum(F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0))).alias("tokens"),
    )


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    """One row per counted attempt, a merge with all the batches in it."""
    if path_kind(spark, f"{folder}/commits") is None:
        return spark.createDataFrame([], _COMMIT)
    entries = spark.read.schema(_COMMIT).parquet(f"{folder}/commits")
    merge = entries.where("merged is not null").agg(F.max(F.struct("at", "attempt", "merged")).alias("last"))
    merge = merge.where("last is not null").select("last.*")
    first = entries.where("merged is null").groupBy("batch").agg(F.min(F.struct("at", "attempt")).alias("first"))
    rest = first.join(merge.select(F.explode("merged").alias("batch")), "batch", "left_anti")
    no_batch, none = F.lit(None).cast("string"), F.lit(None).cast("array<string>")
    return rest.select("batch", "first.attempt", "first.at", none.alias("merged")).union(merge.select(no_batch, "attempt", "at", "merged"))


def _commit(sums: DataFrame, folder: str, batch: str | None, merged: list[str] | None = None) -> None:
    """Write sums from all tasks, then the entry that makes them count."""
    attempt = uuid.uuid4().hex
    sums.write.parquet(f"{folder}/sums/attempt={attempt}")
    entry = sums.sparkSession.createDataFrame([(batch, attempt, time.time_ns(), merged)], _COMMIT)
    entry.coalesce(1).write.mode("append").parquet(f"{folder}/commits")


def _committed(commits: DataFrame) -> set[str]:
    """Names of all counted batches."""
    rows = commits.select("batch", "merged").collect()
    return {r["batch"] for r in rows if r["batch"] is not None}.union(*(r["merged"] or [] for r in rows))


def commit_batch(changes: DataFrame, folder: str, batch: str) -> bool:
    """Add the changes of ``batch`` to the totals kept in ``folder``; tells whether they were new.

    Repeating a batch, after a failure or by mistake, is harmless, whatever it then holds: a batch
    that already counts is left alone, and of attempts that run side by side the first to finish counts.
    """
    spark = changes.sparkSession
    if batch in _committed(_commits(spark, folder)):
        return False
    _commit(signed_changes(changes), folder, batch)
    return True


def merge_batches(spark: SparkSession, folder: str) -> None:
    """Sum all batches counted so far into one. Not to be run by two jobs at a time."""
    batches = _committed(_commits(spark, folder))
    if batches:
        _commit(token_totals(spark, folder), folder, None, sorted(batches))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` after all committed batches."""
    attempts = [r["attempt"] for r in _commits(spark, folder).select("attempt").collect()]
    if not attempts:
        return spark.createDataFrame([], _SUMS)
    return (
        spark.read.schema(_SUMS).parquet(*(f"{folder}/sums/attempt={a}" for a in attempts)).groupBy(*GROUPS)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents <> 0 or tokens <> 0")
    )
