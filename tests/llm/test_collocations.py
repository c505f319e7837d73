"""Collocations equal a plain count of all phrases, however few of them the sample proposes."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from adquality.llm import collocations
from adquality.session import session_settings


def made_up_texts(seed=3):
    """Made-up lines of a few words each, some of which like to stand together, with odd ones among them."""
    dice = random.Random(seed)
    words = ["red", "Fox", "über", "\x00", "a", "of", "the", "zz"]
    rows = [("en", None), (None, "the red fox"), ("fr", ""), ("fr", " \t ."), (None, "The red\tfox!")]
    for _ in range(150):
        line = []
        for _ in range(dice.randrange(30)):
            line.append(dice.choice([*words, "new york city", "new york", "one two three four five six", "stop.", "go,\n"]))
        rows.append((dice.choice(["en", "en", "de", "und"]), dice.choice([" ", "  ", "\t"]).join(line)))
    return rows + rows[-20:]


def expected(rows, min_count, per_lang, percent):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda found: found[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for length in range(1, 6):
                counts.update((lang, *words[at : at + length]) for at in range(len(words) - length + 1))
    found = {phrase: n for phrase, n in counts.items() if n >= min_count and len(phrase) > 2}
    rows = []
    for (lang, *words), a in found.items():
        around = [
            n for (other, *longer), n in found.items()
            if other == lang and len(longer) > len(words) and f" {' '.join(words)} " in f" {' '.join(longer)} "
        ]
        if any(100 * n >= percent * a for n in around):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
            cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        rows.append((lang, -score, -a, " ".join(words).encode(), left, right, total[lang]))
    rows.sort()
    result, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in rows:
        rank[lang] += 1
        if rank[lang] <= per_lang:
            result.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return result


@pytest.mark.parametrize("sample, min_count, per_lang, percent", [(0.5, 12, 1000, 100), (0.0, 12, 7, 100), (1.0, 3, 1000, 60)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, sample, min_count, per_lang, percent):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 50)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*row, 1.0) for row in rows], "lang string, text string, n double").repartition(3)
    got = collocations.collocations(
        docs, min_count=min_count, per_lang=per_lang, absorbed_percent=percent, sample=sample
    )
    want = expected(rows, min_count, per_lang, percent)
    assert len(want) > 10
    assert sorted(map(tuple, got.collect())) == want


def test_slices_share_words_and_count_each_phrase_once(monkeypatch):
    text = b"a b c a b\xffa b c d a b c"
    whole = Counter()
    for size in (4, 1000):
        monkeypatch.setattr(collocations, "SLICE_BYTES", size)
        counts = Counter()
        for tokens, counted in collocations.token_slices(text, 4):
            for length, places, _, n in collocations.phrase_counts(tokens, counted, 5, 0, collocations.Phrases(), None):
                counts.update({b" ".join(tokens[at : at + length]): count for at, count in zip(places.tolist(), n.tolist())})
        whole = whole or counts
        assert counts == whole
    assert whole[b"a b c"] == 3 and whole[b"b a"] == 0


def test_a_second_pass_counts_what_the_first_left_out():
    dice = random.Random(4)
    tokens = [dice.choice([b"a", b"b", b"c", b"d", b"e"]) for _ in range(300)]
    # So full a table takes many phrases for proposed ones whose parts are not.
    half = collocations.Phrases(np.random.default_rng(4).integers(0, 2**64, collocations.TABLE_WORDS, np.uint64))

    def counted(proposed, done):
        return {
            b" ".join(tokens[at : at + length])
            for length, places, _, _ in collocations.phrase_counts(tokens, 0, 5, 0, proposed, done) for at in places.tolist()
        }

    first, second = counted(half, None), counted(collocations.Phrases(), half)
    assert first | second == counted(collocations.Phrases(), None)
    assert not first & second


def test_rows_of_each_pass_grow_with_the_texts(spark, monkeypatch):
    """Four times the texts make more phrases frequent, but no pass may return more rows for each text then."""
    dice = random.Random(5)
    # Made-up words, each of them frequent, while their pairs are so only in four copies.
    text = " ".join(dice.choice("abcdefghij") for _ in range(4000))
    frame, made = type(spark.range(1)), []
    plain = frame.mapInArrow

    def measured(rows, step, *args, **settings):
        if rows.columns != ["lang", "text"]:
            return plain(rows, step, *args, **settings)
        made.append(total := spark.sparkContext.accumulator(0))

        def run(batches):
            for batch in step(batches):
                total.add(batch.num_rows)
                yield batch

        return plain(rows, run, *args, **settings)

    monkeypatch.setattr(frame, "mapInArrow", measured)

    def rows_made(copies):
        made.clear()
        texts = spark.createDataFrame([("en", text)] * copies, "lang string, text string").repartition(copies)
        # One text for each batch, however the copies are dealt.
        with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
            found = collocations.frequent_phrases(texts, 100, 2, 1.0).count()
        return found, [total.value for total in made]

    (few, once), (many, four_times) = rows_made(1), rows_made(4)
    assert many > 5 * few
    assert len(once) == len(four_times) and all(b <= 4 * a for a, b in zip(once, four_times))


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
