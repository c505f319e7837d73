"""Corpus operators against plain versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adquality.llm import (
    common, language_id, licenses, line_dedup, mixing, near_duplicates, nearest, quality, sharding, subwords, toxicity,
)

COLUMNS = "doc_id long, text string, lang string, source string, quality string"
ODD = [None, "", " \n\t", "one", "MIT License", "é" * 50, "a b c d e f " * 900]


def words(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abdeilmnorst", k=rng.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, near copies, a shared line, repeated rows, nulls, and a column with a name operators use."""
    rng = random.Random(3)
    texts = [words(rng, rng.randint(20, 90)) for _ in range(60)]
    texts += [text.replace(" ", "  ", 1) for text in texts[:5]] + [text + " end" for text in texts[5:15]]
    texts = [text + "\n Shared LINE " if at % 5 == 0 else text for at, text in enumerate(texts)] + ODD
    rows = [(at, text, rng.choice(["en", "fr", None]), rng.choice(["a", "a", "b", None]), "x") for at, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[1], (None, texts[2], None, None, None)], COLUMNS)


def same_rows(docs, result):
    assert sorted(map(repr, docs.select("doc_id", "text").collect())) == sorted(map(repr, result.select("doc_id", "text").collect()))


def test_quality_counts_repeats_and_keeps_columns(docs):
    assert quality.measure(b"a b c d e x a b c d e")[4] == 10
    assert quality.measure("é# é#\né# é#\n".encode()) == (4, 8, 4, 1, 0, 2)
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns and 60 <= kept.count() <= docs.count()
    assert quality.good_documents(docs.limit(0)).count() == 0


def test_perfect_hash_numbers_each_key_once():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    assert sorted(line_dedup.PerfectHash.build(keys).find(keys)) == list(range(5000))


def test_line_index_tells_equal_keys_apart():
    hashes = np.array([[5, 1], [5, 2], [7, 1]], np.uint64)
    index = line_dedup.LineIndex.build(hashes[:, 0], hashes[:, 1], np.array([10, 20, 30]))
    assert index.count(np.append(hashes, np.array([[5, 3]], np.uint64), axis=0)).tolist() == [10, 20, 30, 0]


def test_samples_of_huge_classes_are_not_empty():
    for count in (10**4, 10**9, 10**13):
        share = (common.sample_limit(5000, count) + 2**63) / 2**64
        assert share * count == pytest.approx(5000)


@pytest.mark.parametrize("lines_per_shard", [4_000_000, 1])
def test_shared_lines_go_everywhere(docs, lines_per_shard):
    cleaned, name = line_dedup.without_common_lines(docs, 10, lines_per_shard)
    for row in cleaned.select("text", f"{name}.*").toDF("text", "left", "lines", "dropped").collect():
        if row.text is not None:
            kept = [line for line in row.text.split("\n") if line.strip().lower() != "shared line"]
            assert (row.left, row.dropped) == ("\n".join(kept), row.text.count("\n") + 1 - len(kept))


def test_shards_are_even_and_gapless(docs):
    sharded = sharding.shuffled_shards(docs, ["doc_id", "text"], F.lit(100), 7, bucket_bytes=900)
    same_rows(docs, sharded)
    counts = [(row.n, row.least, row.most) for row in sharded.groupBy("shard").agg(
        F.countDistinct("slot").alias("n"), F.min("slot").alias("least"), F.max("slot").alias("most")).collect()]
    assert len(counts) == 7 and all(least == 0 and most == n - 1 for n, least, most in counts)
    assert max(counts)[0] - min(counts)[0] <= 1
    assert sharding.shuffled_shards(docs.limit(0), ["doc_id"], F.lit(1), 3).count() == 0


def test_licence_search_forgives_typing_errors():
    notices = licenses.LICENCE_NAMES
    assert [len(one) for one in licenses.scan(b"MIT Licence, mit license; CC-BY gnu genral public license", notices)[1]] == [1, 0, 1, 2]
    for text in (b"permit licenses of cc byte", b"submit license forms", b"a kit license"):
        assert licenses.scan(text, notices)[1] == [[], [], [], []], text


def test_licence_search_takes_long_texts_of_notices():
    found = licenses.scan(b"the MIT license. an apache licence; " * 20_000, licenses.LICENCE_NAMES)[1]
    assert [len(one) for one in found] == [0, 20_000, 0, 20_000]
    assert (found[1][-1].first_word, found[1][-1].last_word) == (119_998, 119_999)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {at: rng.integers(-3, 4, 4) / 4 for at in range(80)}
    rows = [(at, one.tolist()) for at, one in vectors.items()] + [(200, None), (201, [1.0, None, 0.0, 0.0]), (202, [float("nan")] * 4), (3, vectors[3].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.top_k(table, F.col("id") % 10 == 0, 3, rows_per_shard=9, queries_per_block=3, fan_in=2)
    whole = {at: np.floor(one * 256) for at, one in vectors.items()}
    expected = [
        (query, rank, at, -score)
        for query in range(0, 80, 10)
        for rank, (score, at) in enumerate(sorted((-int(whole[query] @ one), at) for at, one in whole.items() if at != query)[:3], 1)
    ]
    assert sorted(map(tuple, found.collect())) == expected


def test_near_duplicates_equal_brute_force(docs):
    like = near_duplicates.Likeness(words=3, percent=70, common_from=2, tile=3)
    rows = near_duplicates.with_classes(docs, like).select("text", "likeness.class").collect()
    sets = [set(near_duplicates.shingles((row.text or "").encode(), 3).tolist()) for row in rows]
    group = list(range(len(rows)))
    for at, one in enumerate(sets):
        for to in range(at):
            if one and sets[to] and 100 * len(one & sets[to]) >= 70 * len(one | sets[to]):
                old, new = group[at], group[to]
                group = [new if number == old else number for number in group]
    pairs = {(number, row["class"]) for number, row, one in zip(group, rows, sets) if one}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    assert all(row["class"] is None for row, one in zip(rows, sets) if not one)


def test_chunked_encoding_equals_the_library(spark, docs):
    model = subwords.model_bytes(None)
    library = subwords.pieces_of(model).library
    encoded, name = subwords.with_ids(docs, model, chunk_chars=40)
    for row in encoded.select("text", f"{name}.*").collect():
        assert row.round_trip and row.ids == (None if row.text is None else library.encode(row.text))


def test_mix_meets_targets(docs):
    rows = mixing.with_copies(docs).select("source", "mix.*").collect()
    assert len(rows) == docs.count()
    for source in {row.source for row in rows}:
        of = [row for row in rows if row.source == source]
        taken = sum(row.size * row.copies for row in of)
        assert abs(taken - of[0].target) <= max(row.size for row in of) / 2
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("step", [quality.good_documents, near_duplicates.one_of_each, mixing.mixed_documents, subwords.token_table])
def test_other_columns_may_have_any_name(docs, step):
    names = ["likeness", "mix", "ids", "n_tokens", "round_trip", "_own", "_key", "_unit", "_place", "_copy", "row", "size"]
    rows = docs.select("doc_id", "text", "lang", "source", *(F.lit(name).alias(name) for name in names))
    result = step(rows).select(*names).distinct().collect()
    assert result == [tuple(names)]


def tables(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))


def test_languages_of_held_out_documents(spark, docs):
    rows = language_id.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    right = rows.where("held_out").join(tables(spark, "documents"), "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")))
    assert right.first()[0] > 0.95
    judged, name = language_id.with_language(docs, None)
    assert {row[0] for row in judged.select(f"{name}.language").collect()} == {"und"}


def test_toxicity_ranks_held_out_documents(spark):
    rows = toxicity.toxic_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    scores = rows.where("held_out").join(tables(spark, "labels"), "doc_id").select("toxic", "predicted").collect()
    flagged = [row.toxic for row in scores if row.predicted]
    assert flagged and sum(flagged) / len(flagged) > 0.9


def test_machine_learns_a_pair_that_neither_word_tells():
    groups = [toxicity.terms(text, 1 << 12) for text in (b"those people", b"those trees", b"nice people", b"nice trees")] * 200
    toxic = np.array([1, 0, 0, 0] * 200)
    machine = toxicity.train(groups, toxic, 0.25, toxicity.Fitting(buckets=1 << 12))
    assert machine.score(groups[0]) > 0.8 and max(machine.score(one) for one in groups[1:4]) < 0.3


def test_machine_knows_inflections_it_has_not_seen():
    endings = [a + b for a in "abcdefgh" for b in "klmnopqr"]
    texts = [f"you grumb{end}".encode() for end in endings] + [f"you plant{end}".encode() for end in endings]
    found = [toxicity.terms(text, 1 << 12) for text in texts]
    machine = toxicity.train(found, np.repeat([1, 0], len(endings)), 0.5, toxicity.Fitting(buckets=1 << 12))
    assert machine.score(toxicity.terms(b"you grumbzz", 1 << 12)) > 0.7
    assert machine.score(toxicity.terms(b"you plantzz", 1 << 12)) < 0.3
