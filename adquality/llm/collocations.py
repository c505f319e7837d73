"""Phrases whose words occur together more often than by chance, by Toivonen's method.

A sample of the texts proposes the phrases that may be frequent. One pass over all
texts then counts these, and with them their border: phrases that are not
proposed, but whose parts all are. If a border phrase turns out to be frequent, the
sample has missed it and perhaps longer ones, so another pass counts what such
phrases newly admit, at all lengths, and then nothing is missed.

Words are counted by their text, phrases by two 64-bit keys: those of the phrase
without its last word (head) and without its first (tail). Phrases of different
words can only be taken for one if two such keys agree by chance at once, or the
hashes of two words. The frequent phrases are spelled from their heads and tails in
the end. So their texts are never gathered from all over the corpus, which would
take more rows for each text the more phrases are frequent.

Texts learn which phrases are proposed from a bit table of fixed size. A phrase that
is taken for another there is only counted in vain.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adquality.llm.common import read_table
from adquality.session import saved

#: Ends a piece; no UTF-8 text holds this byte.
END = b"\xff"
PIECES = bytes.maketrans(b".,;:!?\n\v\f\r" + bytes(range(65, 91)), END * 10 + bytes(range(97, 123)))
BETWEEN_WORDS = re.compile(rb"[ \t\xff]")
SLICE_BYTES = 1_000_000
#: The bit table takes 2^23 bytes.
TABLE_WORDS = 1 << 20
#: What tells phrases apart. Only words have a language and a text here.
PHRASE = ("lang", "word", "words", "head", "tail")
PHRASE_COUNTS = "lang string, word string, words long, head long, tail long, n long"


# ---------------------------------------------------------------- counting in texts

@dataclass
class Phrases:
    """A set of phrases as bits at the places of their keys; without bits, every phrase is in it."""

    bits: np.ndarray | None = None

    def has(self, keys: np.ndarray) -> np.ndarray:
        if self.bits is None:
            return np.ones(len(keys), bool)
        return self.bits[keys >> np.uint64(44)] >> (keys & np.uint64(63)) & np.uint64(1) == 1


def joined_keys(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The keys of phrases, from the keys of their heads and tails; a word has its hash as head and no tail."""
    keys = head * np.uint64(0x9E3779B97F4A7C15) + tail
    return (keys ^ keys >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def token_slices(text: bytes, overlap: int) -> Iterator[tuple[list[bytes], int]]:
    """The words and piece ends of ``text``, a few megabytes at a time.

    Each slice begins with the last ``overlap`` tokens of the one before; their number is given too.
    """
    start, tokens = 0, []
    while start < len(text):
        cut = BETWEEN_WORDS.search(text, start + SLICE_BYTES)
        stop = cut.end() if cut else len(text)
        before = tokens[len(tokens) - min(overlap, len(tokens)) :]
        tokens = before + text[start:stop].replace(END, b" " + END + b" ").split()
        yield tokens, len(before)
        start = stop


def phrase_counts(tokens: list[bytes], counted: int, longest: int, seed: int, proposed: Phrases,
                  done: Phrases | None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, the phrases to count: where each stands, its head and tail, and how often it occurs.

    Those are all words, and all phrases of which both parts, without the last and
    without the first word, are ``proposed``. Phrases that were counted when
    ``done`` was proposed are left out, and any other one counts as proposed for
    longer ones, so that one such pass leaves no gap. An occurrence that ends within the first
    ``counted`` tokens belongs to the slice before.
    """
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    code, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
    hashes = np.array([xxhash.xxh3_64_intdigest(word, seed) for word in words], np.uint64)
    starts = np.flatnonzero(code != (words.index(END) if END in words else -1))
    phrase, ends = code[starts], np.stack([hashes, np.zeros_like(hashes)])
    fresh = np.full(len(words), done is None)
    for length in range(1, longest + 1):
        # Here ``phrase`` numbers the phrase at each start, ``ends`` and ``fresh`` go by that number.
        own = starts + length - 1 >= counted
        n = np.bincount(phrase[own], minlength=len(fresh))
        chosen = np.flatnonzero(fresh & (n > 0))
        example = np.zeros(len(fresh), np.int64)
        example[phrase] = starts
        yield length, example[chosen], ends[:, chosen], n[chosen]
        if length == longest:
            return
        keys = joined_keys(*ends)
        passes = (proposed.has(keys) | (fresh if done else False))[phrase]
        # A phrase that was not counted then may still seem to be in ``done``, whose bits others share.
        old = (done.has(keys) & ~fresh)[phrase] if done else np.zeros(len(phrase), bool)
        # A longer phrase joins two that start one after the other.
        joined = np.flatnonzero(passes[:-1] & passes[1:] & (np.diff(starts) == 1))
        last = code[starts[joined] + length]
        pair, distinct = pd.factorize(phrase[joined] * len(words) + last)
        fresh = np.ones(len(distinct), bool)
        fresh[pair] = ~(old[joined] & old[joined + 1]) if done else True
        ends = np.zeros((2, len(distinct)), np.uint64)
        ends[:, pair] = keys[phrase[joined]], keys[phrase[joined + 1]]
        starts, phrase = starts[joined], pair


def slices_by_language(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[tuple[str, int, list[bytes], int]]:
    """Each slice of the texts of a language with its name and the seed of its hashes."""
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang in list(texts):
            seed = xxhash.xxh3_64_intdigest(lang.encode())
            for tokens, counted in token_slices(END.join(texts.pop(lang)).translate(PIECES), overlap):
                yield lang, seed, tokens, counted


def key_counter(longest: int):
    """Counts all phrases by key alone, which is enough to propose them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, seed, tokens, counted in slices_by_language(batches, longest - 1):
            for _, _, ends, n in phrase_counts(tokens, counted, longest, seed, Phrases(), None):
                yield pa.RecordBatch.from_pydict({"key": joined_keys(*ends).view(np.int64), "n": n})

    return count


def phrase_counter(longest: int, proposed, done):
    """Counts phrases, and as one of no words all words of a language.

    ``proposed`` is a broadcast bit table, ``done`` another or None.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = Phrases(proposed.value), Phrases(done.value) if done else None
        for lang, seed, tokens, counted in slices_by_language(batches, longest - 1):
            for length, places, ends, n in phrase_counts(tokens, counted, longest, seed, now, before):
                langs = texts = pa.nulls(len(n), pa.string())
                lengths = np.full(len(n), length)
                if length == 1:
                    texts = pa.array([*(tokens[at] for at in places.tolist()), b""], pa.binary()).cast(pa.string())
                    langs = pa.array([lang] * len(texts), pa.string())
                    lengths, n = np.append(lengths, 0), np.append(n, n.sum())
                    ends = np.pad(ends, ((0, 0), (0, 1)))
                head, tail = ends.view(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"lang": langs, "word": texts, "words": lengths, "head": head, "tail": tail, "n": n}
                )

    return count


def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to counted phrases the keys that they have as heads and tails of longer ones."""
    for batch in batches:
        head, tail = (batch.column(name).to_numpy().view(np.uint64) for name in ("head", "tail"))
        yield batch.append_column("key", pa.array(joined_keys(head, tail).view(np.int64)))


# ---------------------------------------------------------------- mining on Spark

def bits_of(phrases: DataFrame) -> np.ndarray:
    """The bit table of ``phrases``. At most a row for each of its words comes to the driver."""
    word = F.shiftrightunsigned("key", 44).alias("word")
    rows = phrases.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(TABLE_WORDS, np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def spelled(found: DataFrame, longest: int) -> DataFrame:
    """The phrases of ``found`` by their words. With a phrase, its head and tail must be there too."""
    shorter = found.where("words < 2").select("lang", F.col("word").alias("phrase"), "words", "n", "key", F.col("word").alias("last"))
    phrases = shorter.drop("key", "last")
    for length in range(2, longest + 1):
        heads = shorter.select("lang", F.col("key").alias("head"), F.col("phrase").alias("before"))
        tails = shorter.select("lang", F.col("key").alias("tail"), "last")
        longer = found.where(F.col("words") == length).drop("lang").join(heads, "head").join(tails, ["lang", "tail"])
        phrase = F.concat_ws(" ", "before", "last").alias("phrase")
        shorter = saved(longer.select("lang", phrase, "words", "n", "key", "last"), "spelled-phrases")
        phrases = phrases.union(shorter.drop("key", "last"))
    return phrases


def frequent_phrases(texts: DataFrame, min_count: int, longest: int, sample: float) -> DataFrame:
    """All phrases of ``texts`` (lang, text) that occur ``min_count`` times or more, with their counts.

    A row with an empty phrase holds the number of all words of a language.
    """
    spark = texts.sparkSession

    def counted(proposed, done) -> DataFrame:
        counts = texts.mapInArrow(phrase_counter(longest, proposed, done), PHRASE_COUNTS)
        counts = counts.groupBy(*PHRASE).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        return counts.mapInArrow(with_keys, f"{PHRASE_COUNTS}, key long")

    # What occurs min_count times is in the sample this often, but for three standard deviations.
    expected = sample * min_count
    least = max(1, math.floor(expected - 3 * math.sqrt(expected)))
    # The longest phrases need no proposal, as nothing extends them.
    sampled = texts.sample(sample, seed=1).mapInArrow(key_counter(longest - 1), "key long, n long")
    bits = bits_of(sampled.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    proposed = spark.sparkContext.broadcast(bits)
    found = saved(counted(proposed, None), "frequent-phrases")
    more = bits | bits_of(found.where(F.col("words").between(1, longest - 1)))
    if (more != bits).any():
        missed = counted(spark.sparkContext.broadcast(more), proposed).where("words > 1")
        found = found.union(saved(missed, "missed-phrases"))
    return spelled(found, longest)


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 100, longest: int = 5, per_lang: int = 2000,
    absorbed_percent: int = 100, sample: float = 0.15,
) -> DataFrame:
    """The ``per_lang`` strongest phrases of two to ``longest`` words in each language.

    Texts are cut into pieces at ``.,;:!?`` and line ends, A-Z count as lower case,
    and words are what stands between blanks and tabs. ``a`` counts a phrase, ``n``
    all words of the language. A phrase is cut in two where that explains it best:
    ``l`` and ``r`` count its parts, and score = floor(1000 * a * n / (l * r)), the
    lowest of all cuts, the first of equal ones. A phrase inside a longer one that
    occurs at least ``absorbed_percent`` as often is left out.

    A null language is ``und``; null and empty texts have no words; repeated rows
    count each time. Ties in rank go to the larger ``a``, then to the phrase that
    comes first in byte order. Other columns play no part.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    counts = saved(frequent_phrases(texts, min_count, longest, sample), "phrase-counts")
    phrases = counts.where("words > 1").withColumn("word", F.split("phrase", " ")).withColumnRenamed("n", "a")

    def part(start, length):
        return F.concat_ws(" ", F.slice("word", start, length.cast("int")))

    # A longer phrase around this one is as frequent as a phrase in between, so one more word is enough.
    longer = phrases.where("words > 2").select(
        "lang", F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase"), "a"
    )
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    alone = phrases.join(longer, ["lang", "phrase"], "left")
    alone = alone.where(F.col("around").isNull() | (100 * F.col("around") < absorbed_percent * F.col("a")))
    cuts = alone.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
        part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"),
    )
    for name, of in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(of), F.col("n").alias(name)), ["lang", of])
    cuts = cuts.join(counts.where("words = 0").select("lang", "n"), "lang")
    # Products of counts may pass 64 bits.
    a, l, r, n = (f"cast({name} as decimal(38, 0))" for name in "alrn")
    score = F.expr(f"(1000 * {a} * {n}) div ({l} * {r})")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(best).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First the best of each part of a language, so that no task ranks a whole one.
    parts = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "part"], ["lang"]):
        parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"))
        parts = parts.where(F.col("rank") <= per_lang)
    return parts.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
