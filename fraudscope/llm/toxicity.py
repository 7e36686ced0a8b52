"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Few texts are confirmed toxic, and texts without that mark may be toxic too,
so they cannot serve as clean examples.  The non-negative estimator of Kiryo
et al. (2017) takes the share of toxic texts (the class prior) as known,
estimates the error on clean texts as that on unlabelled texts less the part
that toxic ones cause, and stops following it where it falls below zero.

Features are the words of a text and their first ``STEM`` letters, since
insults come with many endings.  Several classifiers learn side by side, one
Spark task each, from the same toxic texts and their own unlabelled ones, and
their weights are averaged.  The result is one weight per feature, so scoring
is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.common import read_documents, use_small_batches
from fraudscope.session import table_path

CLASSIFIERS = 4
TOXIC_TEXTS = 2000  # about so many confirmed texts are learned from, chosen by a hash of their id
UNLABELLED_TEXTS = 4000  # about so many more for each classifier
USUAL_PRIOR = 0.1  # taken where the labels name no clean text
STEM = 6
LEAST_TEXTS = 4  # features in fewer toxic texts are left out
STEPS = 300
RATE = 0.03
PENALTY = 0.3  # on squared weights, divided by the number of toxic texts
WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1_000_000


class Model(NamedTuple):
    bias: float
    weights: dict[str, float]


def features(text: str) -> dict[str, float]:
    """Each distinct word, and each stem (marked by ``*``) by the logarithm of how many of the words share it."""
    words = set(WORD.findall(text.lower()))
    stems = Counter([w[:STEM] for w in words if len(w) >= STEM])
    return dict.fromkeys(words, 1.0) | {s + "*": math.log2(1 + n) for s, n in stems.items()}


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class _Sparse:
    """Texts as a sparse matrix over a vocabulary."""

    def __init__(self, texts: list[dict[str, float]], vocabulary: dict[str, int]) -> None:
        cells = [(row, vocabulary[f], x) for row, found in enumerate(texts) for f, x in found.items() if f in vocabulary]
        rows, columns, values = zip(*cells) if cells else ((), (), ())
        self.row, self.column = np.array(rows, np.int64), np.array(columns, np.int64)
        self.value, self.shape = np.array(values, float), (len(texts), len(vocabulary))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column] * self.value, self.shape[0])

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, slopes[self.row] * self.value, self.shape[1])


def learn(toxic: list[str], unlabelled: list[str], prior: float) -> Model:
    """One logistic classifier by the non-negative positive-unlabelled risk."""
    confirmed = [features(t) for t in toxic]
    used = Counter(f for found in confirmed for f in found)
    names = sorted(f for f, n in used.items() if n >= min(LEAST_TEXTS, len(toxic)))
    vocabulary = {f: i for i, f in enumerate(names)}
    p, u = _Sparse(confirmed, vocabulary), _Sparse([{f: x for f, x in features(t).items() if f in vocabulary} for t in unlabelled], vocabulary)
    n = len(names)
    weights, total = np.zeros(n + 1), np.zeros(n + 1)  # the last weight is the bias
    weights[n] = np.log(prior / (1 - prior))
    mean, square = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, STEPS + 1):
        on_toxic, on_unlabelled = p.scores(weights) + weights[n], u.scores(weights) + weights[n]
        clean_risk = np.logaddexp(0, on_unlabelled).mean() - prior * np.logaddexp(0, on_toxic).mean()
        called_toxic = _sigmoid(on_toxic)
        slopes = prior * (called_toxic - 1) / len(toxic)
        others = np.zeros(len(unlabelled))
        if clean_risk >= 0:
            slopes = slopes - prior * called_toxic / len(toxic)
            others = _sigmoid(on_unlabelled) / len(unlabelled)
        gradient = np.append(p.gradient(slopes) + u.gradient(others) + PENALTY / len(toxic) * weights[:n], slopes.sum() + others.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights = weights - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        if step > STEPS // 2:
            total += weights
    total /= STEPS - STEPS // 2
    return Model(float(total[n]), dict(zip(names, total.tolist())))


def _chosen(key: Column, most: int, rows: int) -> Column:
    """Whether a row is among about ``most`` of ``rows``, by a hash of its key."""
    share = min(1.0, most / max(rows, 1))
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)) < int(np.ceil(share * BUCKETS))


def fit(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> Model:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Rows with ``toxic`` 1 confirm their document; all other documents are
    unlabelled, and null texts are empty.  ``prior`` is the share of toxic
    documents.  Without it, it is their share among the labels, or
    ``USUAL_PRIOR`` if those name only toxic ones.  Without a confirmed text
    nothing is learned and every text gets a score of 0.  An id labelled twice
    counts once, as toxic if either label says so.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.expr("int(toxic = 1)")).alias("_toxic"))
    known, toxic = marks.agg(F.count("*"), F.coalesce(F.sum("_toxic"), F.lit(0))).first()
    if not toxic:
        return Model(-np.inf, {})
    if prior is None:
        prior = toxic / known if toxic < known else USUAL_PRIOR
    prior = min(max(prior, 1e-4), 0.5)
    confirmed = marks.where("_toxic = 1").where(_chosen(F.col("doc_id"), TOXIC_TEXTS, toxic))
    rows = docs.select("doc_id", "text")
    # At most about TOXIC_TEXTS ids, whatever the size of the tables.
    rows = rows.join(F.broadcast(confirmed), "doc_id", "left")
    # A chosen document is one of its group's unlabelled texts, confirmed or not; confirmed ones also teach all groups.
    other = _chosen(F.struct(F.lit("other"), "doc_id"), CLASSIFIERS * UNLABELLED_TEXTS, docs.count())
    own = F.pmod(F.xxhash64(F.lit("group"), "doc_id"), F.lit(CLASSIFIERS)).cast("int")
    place = lambda group, toxic: F.struct(group.alias("group"), F.lit(toxic).alias("toxic"))
    uses = F.concat(
        F.when(other, F.array(place(own, False))).otherwise(F.array()),
        F.when(F.col("_toxic").isNotNull(), F.array(*[place(F.lit(g), True) for g in range(CLASSIFIERS)])).otherwise(F.array()),
    )
    rows = rows.select(F.coalesce("text", F.lit("")).alias("text"), F.explode(uses).alias("use")).select("text", "use.*")

    def train(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["toxic", "text"])
        confirmed, others = group.text[group.toxic].tolist(), group.text[~group.toxic].tolist()
        if not confirmed or not others:
            return pd.DataFrame({"feature": [], "weight": []}).astype({"feature": str, "weight": float})
        model = learn(confirmed, others, prior)
        return pd.DataFrame({"feature": ["", *model.weights], "weight": [model.bias, *model.weights.values()]})

    weights = rows.groupBy("group").applyInPandas(train, "feature string, weight double")
    found = {r.feature: r.weight for r in weights.groupBy("feature").agg(F.avg("weight").alias("weight")).collect()}
    return Model(found.pop("", -np.inf), found)


def score(text: Column, model: Model) -> Column:
    """Probability that each text is toxic; a null is the empty text."""
    spark = SparkSession.getActiveSession()
    use_small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(column: pa.Array) -> pa.Array:
        bias, weights = shared.value
        known, found = weights.keys(), []
        for text in column:
            words = set(WORD.findall((text.as_py() or "").lower()))
            total = bias + sum([weights[w] for w in words & known])
            stems = Counter([w[:STEM] + "*" for w in words if len(w) >= STEM])
            total += sum([weights[s] * math.log2(1 + stems[s]) for s in stems.keys() & known])
            found.append(total)
        return pa.array(_sigmoid(np.array(found, float)), pa.float64())

    return F.when(F.lit(np.isfinite(model.bias)), scores(text)).otherwise(F.lit(0.0))


def held_out() -> Column:
    """A fixed fifth of the documents whose labels the model never sees."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it is at least one half."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "toxic")
    model = fit(docs.where(~held_out()), labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
