"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single words. A factorization machine
also gives every term a short vector and adds the products of the vectors of
terms that occur together, so a pair can weigh more or less than its parts,
such as an insult next to the mention of a group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adquality.llm.common import class_sample, id_remainder, lists_of, read_table, unused_name, utf8

#: ASCII other than letters separates terms. A-Z become a-z.
TO_TERMS = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 97 <= byte <= 122 else 32 for byte in range(256)
)


@dataclass(frozen=True)
class Fitting:
    """Settings of the training.

    ``per_class`` labelled documents are sampled of each class. Terms enter the
    model if they tell the classes apart with ``min_z`` standard errors, in at
    least ``min_documents`` of them; that keeps long documents from adding up noise.
    """

    per_class: int = 4000
    buckets: int = 1 << 20
    min_documents: int = 6
    min_z: float = 6.0
    factors: int = 4
    steps: int = 600
    rate: float = 0.03
    decay: float = 1e-4
    seed: int = 3


#: Lengths, in bytes, of the word beginnings that are terms too.
STEM_BYTES = (4, 5, 6)


def terms(text: bytes, buckets: int) -> np.ndarray:
    """The buckets of a text's distinct words and of their beginnings, in rising order.

    Beginnings stand for all inflections of a word, most of which are too rare to learn one by one.
    """
    words = set(text.translate(TO_TERMS).split())
    stems = {word[:length] + b"-" for length in STEM_BYTES for word in words if len(word) > length}
    hashes = [xxhash.xxh32_intdigest(term) for term in words | stems]
    return np.unique(np.array(hashes, np.int64) % buckets)


@dataclass
class FactorizationMachine:
    """Score of a set of terms: bias + weights + products of the factors of each pair, through a sigmoid."""

    buckets: int
    known: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, found: np.ndarray) -> float:
        """The chance that a text with these term buckets is toxic."""
        at = np.searchsorted(self.known, found)
        at = at[(at < len(self.known)) & (self.known[np.minimum(at, len(self.known) - 1)] == found)] if len(self.known) else at[:0]
        factors = self.factors[at]
        pairs = 0.5 * (factors.sum(axis=0) ** 2 - (factors**2).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def telling_terms(found: list[np.ndarray], toxic: np.ndarray, settings: Fitting) -> np.ndarray:
    """Buckets whose share differs between toxic and other documents beyond chance."""
    counts = np.zeros((2, settings.buckets))
    for label in (0, 1):
        of = [one for one, is_toxic in zip(found, toxic) if is_toxic == label]
        if of:
            counts[label] = np.bincount(np.concatenate(of), minlength=settings.buckets)
    sizes = np.maximum([(toxic == 0).sum(), (toxic == 1).sum()], 1)
    share = counts.sum(axis=0) / sizes.sum()
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / sizes).sum())
    z = np.abs(counts[1] / sizes[1] - counts[0] / sizes[0]) / error
    return np.flatnonzero((z >= settings.min_z) & (counts.sum(axis=0) >= settings.min_documents))


def train(found: list[np.ndarray], toxic: np.ndarray, share: float, settings: Fitting = Fitting()) -> FactorizationMachine:
    """A machine fitted by Adam to term sets and 0/1 labels.

    ``share`` is the share of toxic documents outside the sample, to which the
    classes are weighted.
    """
    known = telling_terms(found, toxic, settings)
    present = np.zeros((len(found), len(known)), np.float32)
    for row, one in enumerate(found):
        present[row, np.isin(known, one, assume_unique=True)] = 1
    sizes = np.maximum([(toxic == 0).sum(), (toxic == 1).sum()], 1)
    importance = np.where(toxic == 1, share / sizes[1], (1 - share) / sizes[0]).astype(np.float32)
    wanted = toxic.astype(np.float32)
    rng = np.random.default_rng(settings.seed)
    bias, weights = np.zeros(1, np.float32), np.zeros(len(known), np.float32)
    factors = rng.normal(0, 0.05, (len(known), settings.factors)).astype(np.float32)
    values = [bias, weights, factors]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, settings.steps + 1):
        sums = present @ factors
        raw = bias + present @ weights + 0.5 * (sums**2 - present @ factors**2).sum(axis=1)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - wanted) * importance
        pull = present.T @ error
        gradients = [
            np.array([error.sum()]),
            pull + settings.decay * weights,
            present.T @ (error[:, None] * sums) - pull[:, None] * factors + settings.decay * factors,
        ]
        for value, gradient, (mean, spread) in zip(values, gradients, moments):
            mean += 0.1 * (gradient - mean)
            spread += 0.01 * (gradient**2 - spread)
            value -= settings.rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return FactorizationMachine(settings.buckets, known, float(bias[0]), weights, factors)


def fit(docs: DataFrame, labels: DataFrame, settings: Fitting = Fitting()) -> FactorizationMachine:
    """A machine from a bounded sample of ``labels`` (doc_id, toxic) and the texts they name.

    Labels without a document or a value are ignored. Without labels the machine
    gives every text an even chance.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    sample = class_sample(labels, "toxic", F.xxhash64(F.lit(settings.seed), "doc_id"), settings.per_class)
    sizes = dict(labels.groupBy("toxic").count().collect())

    @F.arrow_udf("array<long>")
    def term_buckets(texts: pa.Array) -> pa.Array:
        return lists_of([terms(text, settings.buckets) for text in utf8(texts)], pa.int64())

    # The sample has about per_class rows of two classes, so it is small enough to broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = texts.select("doc_id", "toxic", term_buckets("text").alias("terms")).toPandas()
    rows = rows.sort_values(["doc_id", "toxic"])
    found = [np.asarray(one, np.int64) for one in rows["terms"]]
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return train(found, rows["toxic"].to_numpy(np.int64), share, settings)


def with_toxicity(docs: DataFrame, machine: FactorizationMachine) -> tuple[DataFrame, str]:
    """``docs`` with a column for the chance that its text is toxic, and that column's name.

    Null texts score like empty ones: the chance of a text without telling terms.
    """
    name = unused_name(docs, "toxicity")

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([machine.score(terms(text, machine.buckets)) for text in utf8(texts)], pa.float64())

    return docs.withColumn(name, score("text")), name


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    scored, name = with_toxicity(docs, fit(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col(name).alias("score"), (F.col(name) >= 0.7).cast("int").alias("predicted")
    )
