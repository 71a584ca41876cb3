"""Corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm import embedding_dedup, fewest_sequences, jaccard_join, mixing, packing, passages, secret_scan, toxicity, whitening
from lakeops.session import read_table, small_text_batches

# Wanted shares of tokens of documents labelled as of low (0) and of high quality (1).
QUALITY_TARGETS = [0.15, 0.85]


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels are never learned from, so that scores can be tested on them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies and the number of documents it is close to."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind and where they stand."""
    small_text_batches(spark)
    documents = read_table(spark, folder, "documents")
    found = documents.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))

    def text_of(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("found", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id", *(number(k).alias(f"n_{k}") for k in secret_scan.BASE_KINDS),
        F.sha2(text_of(base), 256).alias("base_sha256"), text_of(F.col("found")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, learned from the labels that are not held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.with_toxicity(documents, toxicity.fit_toxicity(documents, labels))
    return scored.select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should appear for the corpus to reach its quality targets."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    mixed = mixing.mix_to_targets(documents, labels, "quality", QUALITY_TARGETS)
    return mixed.select("document.doc_id", F.col("tokens").cast("long").alias("tokens"), "posterior", "rate", "copies")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    left = passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its near-copy component among vectors of its label."""
    return embedding_dedup.near_embeddings(read_table(spark, folder, "embeddings"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's first 32 whitened coordinates."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def tightly_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes in as few sequences of 1024 tokens as found."""
    return fewest_sequences.pack_tightly(read_table(spark, folder, "documents"))
