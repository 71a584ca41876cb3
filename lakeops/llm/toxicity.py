"""Toxicity scores: boosted trees over a few dense text features, calibrated to probabilities.

The lexicon of abusive words is learned from the labelled texts, so it follows the corpus.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.llm.labelled import TRAINING_ROWS, labelled_texts

LEXICON_WORDS = 200
# Least log-likelihood ratio between a word's counts in toxic and other texts.
LEXICON_EVIDENCE = 30.0
# ... and least part of the best word's ratio, which leaves out words of a few copied texts.
LEXICON_SHARE = 0.05
# Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = "you your yours yourself u ur tu toi vous votre du dich dir ihr euch tú usted ustedes vosotros"

FEATURES = ("abuse", "abuse_density", "abuse_near_you", "capitals", "exclamations", "symbols", "obfuscated", "size")


class ToxicityModel(NamedTuple):
    """What scoring needs. Without both classes among the labels there are no trees, only the rate."""

    lexicon: list[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    rate: float


def folded(text: Column) -> Column:
    """Lower case, with digits and signs that stand for letters put back."""
    return F.translate(F.lower(text), "013457@$", "oieastas")


def _features(text: Column, lexicon: list[str]) -> list[Column]:
    text = F.coalesce(text, F.lit(""))
    plain = folded(text)
    words = F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1))
    size = F.greatest(F.length(text), F.lit(1))
    abusive = "|".join(re.escape(w) for w in lexicon) or "(?!)"
    person = SECOND_PERSON.replace(" ", "|")
    near = rf"(?U)\b(?:{person})\b(?:\W+\w+){{0,3}}?\W+(?:{abusive})\b|\b(?:{abusive})\W+(?:\w+\W+){{0,3}}?(?:{person})\b"
    abuse = F.regexp_count(plain, F.lit(rf"(?U)\b(?:{abusive})\b"))
    return [
        F.log1p(abuse).alias("abuse"),
        (abuse * 100 / words).alias("abuse_density"),
        # Only texts with abusive words can have them near a second person.
        F.when(abuse > 0, F.regexp_count(plain, F.lit(near)) * 100 / words).otherwise(0.0).alias("abuse_near_you"),
        (F.regexp_count(text, F.lit(r"\p{Lu}")) / size).alias("capitals"),
        (F.regexp_count(text, F.lit("[!?]")) / size).alias("exclamations"),
        (F.regexp_count(text, F.lit(r"[#$%&*@|~^]")) / size).alias("symbols"),
        (F.regexp_count(text, F.lit(r"\p{L}[0-9@$*]\p{L}")) * 100 / words).alias("obfuscated"),
        F.log1p(size).alias("size"),
    ]


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Words that occur in far more toxic ``text`` rows (label 1) than in others; at most LEXICON_WORDS."""
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    toxic, clean = F.lit(float(totals.get(1, 0))), F.lit(float(totals.get(0, 0)))
    words = labelled.select("label", F.explode(F.array_distinct(F.split(folded("text"), r"[^\p{L}]+"))).alias("word"))
    t, c = F.col("toxic"), F.col("clean")
    expected = (t + c) * toxic / (toxic + clean)
    def part(seen: Column, awaited: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen / awaited)).otherwise(0.0)

    counted = words.where("length(word) > 2").groupBy("word").agg(
        F.sum(F.col("label").cast("double")).alias("toxic"), F.sum(1.0 - F.col("label")).alias("clean")
    )
    best = (
        counted.where(t > 2 * expected)
        .select("word", (2 * (part(t, expected) + part(c, t + c - expected))).alias("evidence"))
        .where(F.col("evidence") >= LEXICON_EVIDENCE)
        .orderBy(F.desc("evidence"), "word").limit(LEXICON_WORDS)
    )
    found = best.collect()
    return sorted(r["word"] for r in found if r["evidence"] >= LEXICON_SHARE * found[0]["evidence"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``documents`` (doc_id, text).

    At most ``rows`` labelled documents are used, chosen by a hash of their id. A fifth of
    them calibrates the trees' scores. NULL labels are left out; of several labels of one
    document the highest counts.
    """
    labelled = labelled_texts(documents, labels, "toxic", rows)
    share = labelled.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return ToxicityModel([], None, None, share or 0.0)
    lexicon = learn_lexicon(labelled)
    to_vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    rows_of = labelled.select("label", (F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(5)) == 0).alias("calibrates"),
                              *_features(F.col("text"), lexicon))
    vectors = to_vector.transform(rows_of).select("label", "calibrates", "features").checkpoint()
    trees = GBTClassifier(labelCol="label", maxIter=15, maxDepth=3, seed=4, cacheNodeIds=False).fit(
        vectors.where("not calibrates")
    )
    judged = trees.transform(vectors).select(
        "calibrates", F.col("label").cast("double").alias("label"), vector_to_array("probability")[1].alias("raw")
    )
    apart = judged.where("calibrates")
    enough = apart.agg(F.sum("label"), F.count(F.lit(1))).first()
    if not enough[0] or enough[0] == enough[1]:  # too few labels to keep some apart
        apart = judged
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(apart)
    return ToxicityModel(lexicon, trees, calibration, share)


def with_toxicity(documents: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``document`` (the whole input row as a struct) and ``score``, the probability of being toxic.

    Packing the row keeps all its columns, whatever their names. NULL texts are scored as
    empty ones; empty texts get a score too.
    """
    rows = documents.select(F.struct("*").alias("document"), documents[text_column].alias("text"))
    if model.trees is None:
        return rows.select("document", F.lit(model.rate).alias("score"))
    dense = rows.select("document", *_features(F.col("text"), model.lexicon))
    scored = model.trees.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(dense))
    scored = scored.select("document", vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(scored).select("document", F.col("prediction").alias("score"))
