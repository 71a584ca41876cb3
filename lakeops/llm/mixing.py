"""Document rates that bring a corpus to target weights of its domains.

Domains are soft: a classifier learned from labelled documents gives each document a
posterior for every domain. Rates, how often a document is to appear, are fitted by
projected gradient steps until the domains' shares of expected tokens match their targets. No rate
falls below a floor, and the corpus grows as far as the targets need.

The fit is a least-squares problem: of all rates that give the domains their shares, those
nearest to 1. Each pass sums the gradient over all documents, takes the step that the curvature
along it allows, and projects every rate to the floor.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.llm.labelled import TRAINING_ROWS, labelled_texts
from lakeops.llm.token_rollups import token_count
from lakeops.session import new_work_dir, small_text_batches, work_root

# Largest part of all tokens by which the domains' expected tokens may be off.
TOLERANCE = 0.001
# Targets are out of reach if a token needs more extra copies than this, as a root mean square.
MOST_EXTRA = 10.0


def _style() -> list[Column]:
    """Features of how a text is written."""
    size = F.greatest(F.length("text"), F.lit(1))
    words = F.regexp_count("text", F.lit(r"\S+"))
    marks = F.regexp_count("text", F.lit(r"[^\p{L}\p{N}\s]+"))
    return [
        (words / size).alias("words"),
        (marks / size).alias("marks"),
        (F.regexp_count("text", F.lit(r"\p{Lu}")) / size).alias("capitals"),
        (F.regexp_count("text", F.lit("[#$%&*@|!]")) / size).alias("symbols"),
        F.log1p(size).alias("size"),
    ]


def _posteriors(documents: DataFrame, labels: DataFrame, label: str, domains: int, rows: int) -> DataFrame:
    """``document``, ``tokens`` and ``posterior`` (an array, one entry per domain) of every row."""
    vectors = VectorAssembler(inputCols=["words", "marks", "capitals", "symbols", "size"], outputCol="features")
    labelled = labelled_texts(documents, labels, label, rows).where(F.col("label").between(0, domains - 1))
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    text = F.coalesce(documents["text"], F.lit(""))
    every = documents.select(F.struct("*").alias("document"), text.alias("text"))
    every = every.select("document", token_count(F.col("text")).cast("double").alias("tokens"), *_style())
    if len(counts) < 2:  # nothing to tell apart: what the labels say, or no knowledge at all
        prior = [float(k in counts) if counts else 1 / domains for k in range(domains)]
        return every.select("document", "tokens", F.array(*map(F.lit, prior)).alias("posterior"))
    model = LogisticRegression(maxIter=30, regParam=1e-4, family="multinomial").fit(
        vectors.transform(labelled.select("label", *_style())).select("label", "features")
    )
    # A fitted model holds the session, which tasks cannot always receive; a loaded one does not.
    saved = new_work_dir(documents.sparkSession, "domain_model")
    model.save(saved)
    model = LogisticRegressionModel.load(saved)
    found = vector_to_array(F.col("probability"))  # labels above the highest one seen have no entry
    padded = F.array(*(F.coalesce(F.get(found, F.lit(k)), F.lit(0.0)) for k in range(domains)))
    return model.transform(vectors.transform(every)).select("document", "tokens", padded.alias("posterior"))


def _aim(moved: np.ndarray) -> Column:
    """The rate after moving by ``moved`` for each domain, before it is projected to the least rate."""
    return sum((F.col("posterior")[k] * float(x) for k, x in enumerate(moved)), F.lit(1.0))


def _fit_rates(known: DataFrame, weights: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The move whose rates give the domains their ``weights``, and the shares that it reaches.

    Of all rates of at least ``least`` that meet the weights, at any size of the corpus, those
    nearest to 1 are wanted. A rate is then a function of one number for each domain, so
    documents need no state between the passes, and only sums leave the executors. If no rates
    meet the weights, the nearest shares on the way from the present ones are taken.
    """
    domains = range(len(weights))

    def expected(moved: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The dual value, every domain's tokens, and how domains overlap where rates can move."""
        aimed = known.select("tokens", "posterior", _aim(moved).alias("aim")).withColumn("rate", F.greatest("aim", F.lit(least)))
        part = [F.col("tokens") * F.col("posterior")[k] for k in domains]
        free = (F.col("aim") >= least).cast("double")
        sums = aimed.agg(
            F.sum(F.col("tokens") * (F.col("rate") - 1) ** 2),
            *(F.sum(part[k] * F.col("rate")) for k in domains),
            *(F.sum(part[k] * F.col("posterior")[j] * free) for k in domains for j in domains),
        ).first()
        extra, *values = (x or 0.0 for x in sums)
        tokens = np.array(values[: len(weights)])
        return extra / 2 - float(moved @ tokens), tokens, np.array(values[len(weights) :]).reshape(len(weights), -1)

    start = expected(np.zeros(len(weights)))
    total = start[1].sum()
    if not total:
        return np.zeros(len(weights)), weights

    def fit(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        across = np.linalg.svd(wanted[None])[2][1:].T  # moves along ``wanted`` only change the size
        moved, (value, tokens, overlap) = np.zeros(len(weights)), start
        while np.abs(tokens / tokens.sum() - wanted).sum() > TOLERANCE:
            if value > MOST_EXTRA**2 / 2 * total:  # the dual value bounds the extra copies of any solution from below
                return None
            gradient = across @ (across.T @ tokens)
            size = float(gradient @ gradient)
            step = size / (float(gradient @ overlap @ gradient) + 1e-9 * total * size)
            while (now := expected(moved - step * gradient))[0] < value + 1e-4 * step * size:
                step = step / 2  # too far
            moved, (value, tokens, overlap) = moved - step * gradient, now
        return moved, tokens / tokens.sum()

    if found := fit(weights):
        return found
    present = start[1] / total
    best, near, far = (np.zeros(len(weights)), present), 0.0, 1.0
    while far - near > 0.01:
        middle = (near + far) / 2
        if found := fit(present + middle * (weights - present)):
            best, near = found, middle
        else:
            far = middle
    return best


def mix_to_targets(
    documents: DataFrame, labels: DataFrame, label: str, targets: list[float],
    least_rate: float = 1.0, rows: int = TRAINING_ROWS,
) -> DataFrame:
    """``document`` (the whole input row), ``tokens``, ``posterior``, ``rate`` and ``copies``.

    ``targets`` are the wanted shares of tokens of the domains 0, 1, ..., which ``labels``
    gives for some documents in its column ``label``. No rate is below ``least_rate``: by
    default every document stays, and the corpus grows until the targets are met. ``copies``
    rounds the rate up or down by a hash of the document's id and text, so that the expected
    tokens are kept. Targets that no such rates meet, or only with more than ``MOST_EXTRA``
    extra copies, are approached as far as possible, with a warning that names the shares.

    Tokens are those of the vocabulary that packing uses; NULL and empty texts have none.
    Repeated rows are documents of their own. Without labels all domains are equally likely,
    and an empty table gives an empty result.
    """
    work_root(documents.sparkSession)
    small_text_batches(documents.sparkSession)
    weights = np.array(targets, dtype=float) / sum(targets)
    judged = _posteriors(documents, labels, label, len(weights), rows)
    stored = new_work_dir(documents.sparkSession, "judged_documents")  # tokens are counted once
    judged.write.parquet(stored)
    judged = documents.sparkSession.read.parquet(stored)
    known = judged.select("tokens", "posterior")

    moved, shares = _fit_rates(known, weights, least_rate)
    if np.abs(shares - weights).sum() > TOLERANCE:
        warnings.warn(f"targets {weights.round(4).tolist()} are out of reach; the shares are {shares.round(4).tolist()}", stacklevel=2)
    draw = F.pmod(F.xxhash64("document.doc_id", "document.text"), F.lit(1 << 30)) / float(1 << 30)
    return judged.withColumn("rate", F.greatest(_aim(moved), F.lit(least_rate))).withColumn(
        "copies", F.floor(F.col("rate") + draw).cast("int")
    )
