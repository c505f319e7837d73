"""The byte model equals a plain recursion over contexts, on small texts with odd ones among them."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adquality.llm import language_model

# Made-up texts; the flag tells which ones are learnt from.
TEXTS = [
    (1, "The cat sat on the mat. The cat ran.", True),
    (2, "the dog sat on THE log", True),
    (3, "the cat sat on the log", False),
    (4, None, True),
    (5, "", False),
    (6, "Ünïcode\t and more \x00 zzz", False),
    (7, "the dog sat on THE log", True),
    (7, "the dog sat on THE log", True),
    (8, "a " * 700 + "end", False),
]


def plain(text):
    return re.sub("[A-Z]", lambda found: found[0].lower(), text or "").encode() + b"\xff"


def decisions(text):
    data = b"\xff" * 5 + plain(text)
    for at in range(5, len(data)):
        code = 1
        for bit in map(int, f"{data[at]:08b}"):
            yield data[at - 5 : at], code, bit
            code = 2 * code + bit


def expected(texts):
    """Scores by text, from counters kept for every context and decision."""
    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    for text in texts:
        for context, code, bit in decisions(text):
            for depth in range(6):
                counts[context[5 - depth :], code][bit] += 1
                if depth:
                    longer[context[6 - depth :], code].add(context[5 - depth :])

    def estimate(zeros, ones):
        value = 1.0
        for seen in range(zeros):
            value *= (seen + 0.5) / (seen + 1)
        for seen in range(ones):
            value *= (seen + 0.5) / (zeros + seen + 1)
        return value

    weighted = {}

    def weight(context, code):
        if (context, code) not in weighted:
            own = estimate(*counts[context, code])
            if len(context) < 5:
                own = (own + math.prod(weight(child, code) for child in longer[context, code])) / 2
            weighted[context, code] = own
        return weighted[context, code]

    def chance(context, code, bit, depth=0):
        here = context[5 - depth :]
        seen = counts[here, code]
        own = (seen[bit] + 0.5) / (sum(seen) + 1)
        if depth == 5 or (context[4 - depth :], code) not in counts:
            return own
        share = estimate(*seen) / 2 / weight(here, code)
        return share * own + (1 - share) * chance(context, code, bit, depth + 1)

    def score(text):
        return sum(math.log10(chance(*decision)) if texts else math.log10(0.5) for decision in decisions(text))

    return score


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", plain(text)[:-1].decode()) + [None]


@pytest.mark.parametrize("learn", [True, False])
def test_scores_equal_a_plain_recursion(spark, learn):
    rows = [(doc_id, text, flag and learn, "x") for doc_id, text, flag in TEXTS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score string").repartition(3)
    got = language_model.text_scores(docs, "doc_id", "text", F.col("learn"), bytes_per_block=100, grams_per_task=50)
    texts = [text for _, text, flag, _ in rows if flag]
    score = expected(texts)
    counts = Counter(token for text in texts for token in tokens(text))
    total = sum(counts.values())
    want = []
    for doc_id, text, _, _ in rows:
        own = tokens(text)
        base = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))) for token in own)
        want.append((doc_id, len(own), sum(counts[token] > 0 for token in own), total, base, score(text)))
    got = sorted(map(tuple, got.collect()))
    assert [row[:4] for row in got] == sorted(row[:4] for row in want)
    for row, other in zip(got, sorted(want)):
        assert row[4:6] == pytest.approx(other[4:], rel=1e-6)


def test_slices_change_nothing(spark, monkeypatch):
    whole = [language_model.grams_of(b"\xff" * 5, plain(text)) for _, text, _ in TEXTS if text]
    monkeypatch.setattr(language_model, "SLICE_BYTES", 7)
    for (_, text, _), grams in zip([row for row in TEXTS if row[1]], whole):
        data = plain(text)
        parts = list(language_model.slices(len(data), language_model.pa.compress(data, "zstd", asbytes=True)))
        assert [key for one, _ in parts for key in one.distinct[one.place]] == list(grams)
        assert len(parts) > 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.text_scores(docs, "doc_id", "text", F.lit(True)).count() == 0


def test_held_out_documents_take_few_bits(spark, small_tables):
    scores = language_model.scored_documents(spark, small_tables).where("held_out and n_tokens > 50")
    assert scores.agg(F.avg("bits_per_byte")).head()[0] < 2.5
