"""Labelled documents for fitting small classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.session import work_root

# Most labelled texts used for fitting: more would not change small models of a few features.
TRAINING_ROWS = 20_000


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and integer ``label`` of at most ``rows`` labelled documents.

    They are chosen by a hash of their id. Rows without id or label are left out; of several
    labels of one document the highest counts. NULL texts are empty.
    """
    work_root(documents.sparkSession)
    chosen = (
        labels.where(labels["doc_id"].isNotNull() & labels[label].isNotNull()).groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").repartition(8).checkpoint()
