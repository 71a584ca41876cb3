"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents that the next one works on,
with all their columns; the last one returns where each piece of a document is packed. ``run``
writes every stage's result to the shared work folder and reads it again, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm import jaccard_join, jobs, mixing, packing, secret_scan, toxicity
from lakeops.session import new_work_dir, read_table, small_text_batches


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    labels = read_table(spark, folder, "labels").where(~jobs.held_out(F.col("doc_id")))
    scored = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.where("score < 0.5").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies: the one with the smallest id.

    Of rows that share this id one stays. A class without any id keeps one row.
    """
    return jaccard_join.one_of_each_class(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    small_text_batches(spark)
    cleaned = docs.withColumn("text", secret_scan.without_secrets(docs["text"]))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def mix_by_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that the qualities' shares of tokens meet their targets; none is dropped."""
    labels = read_table(spark, folder, "labels")
    mixed = mixing.mix_to_targets(docs, labels, "quality", jobs.QUALITY_TARGETS)
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", remove_secrets),
    ("mixing", mix_by_quality),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus_{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
