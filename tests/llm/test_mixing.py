"""Entropy balancing against a plain solver over all documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adquality.llm import mixing
from adquality.llm.mixing import Mix


def plain_rates(sizes, source, language, source_targets, mix):
    """Rates of single documents, by gradient steps and Newton's method on all multipliers at once."""
    groups = np.concatenate([np.eye(source.max() + 1)[source], np.eye(language.max() + 1)[language]], axis=1)
    n_sources = source.max() + 1
    by_language = np.bincount(language, sizes)
    wanted = np.concatenate([source_targets, by_language / sizes.sum() * source_targets.sum()])
    slack = np.concatenate([np.zeros(n_sources), mix.slack * by_language])
    found = np.zeros(len(wanted))
    for _ in range(400):
        rate = mix.most_copies / (1 + np.exp(-groups @ found))
        gradient = groups.T @ (sizes * rate) - wanted + slack * found
        bend = (groups * (sizes * rate * (1 - rate / mix.most_copies))[:, None]).T @ groups + np.diag(slack + 1e-9)
        step = np.linalg.solve(bend, -gradient)
        found += step / max(1, np.abs(step).max())
    return mix.most_copies / (1 + np.exp(-groups @ found))


def test_rates_equal_those_of_a_plain_solver(spark):
    draw = np.random.default_rng(4)
    source, language = draw.integers(0, 4, 900), draw.integers(0, 3, 900)
    language = np.where(draw.random(900) < 0.5, source % 3, language)
    sizes = draw.integers(1, 400, 900).astype(float)
    words = np.zeros((4, 3))
    np.add.at(words, (source, language), sizes)
    targets = words.sum(axis=1) * np.array([0.4, 1.7, 0.9, 1.3])
    mix = Mix(languages=2)
    table = spark.createDataFrame([(row.tolist(), float(t)) for row, t in zip(words, targets)], "words array<double>, target double")
    tilt = mixing.language_multipliers(table, mix)
    found = mixing.rates(mixing.source_multipliers(words, targets, tilt, 2), tilt, 2)
    assert (words * found).sum(axis=1) == pytest.approx(targets)
    assert found[source, language] == pytest.approx(plain_rates(sizes, source, language, targets, mix), abs=1e-3)
    assert np.ptp(found, axis=1).min() > 0.01


def test_languages_keep_their_shares(spark):
    """Source a is mostly English and b mostly French; weights alone would favour English."""
    rows = [
        (at, "word " * (5 + at % 40), "en" if at % 10 < (8 if at % 2 else 3) else "fr", "a" if at % 2 else "b") for at in range(4000)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.with_copies(docs, Mix(weights=(3, 1), share=1.0))
    size, taken = F.sum("mix.size"), F.sum(F.col("mix.size") * F.col("mix.copies"))
    shares = mixed.groupBy("lang").agg(size.alias("size"), taken.alias("taken")).collect()
    for row in shares:
        assert row.taken / sum(r.taken for r in shares) == pytest.approx(row["size"] / sum(r["size"] for r in shares), abs=0.02)
    for row in mixed.groupBy("source").agg(taken.alias("taken"), F.first("mix.target").alias("target")).collect():
        assert row.taken == pytest.approx(row.target, rel=0.002)
