"""Log probability of texts under a byte model learnt by context-tree weighting.

Each byte is eight yes-or-no decisions. A decision has a counter for every
context: the last bytes before it, from none up to ``DEPTH``. A counter predicts
by the Krichevsky-Trofimov estimate. Context-tree weighting mixes the counters of
all depths, each context weighted by how well it has told the training texts apart.

The model has no fixed size: it holds every context of the corpus. So it is never
sent whole to anyone. Texts are packed into blocks; each block asks for the
contexts that occur in it and gets just those back.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adquality.llm.common import id_remainder, read_table
from adquality.session import saved

#: Bytes of context. With the byte they predict, they fit a long.
DEPTH = 5
#: Contexts that agree in so many last bytes are weighted in one task.
SHARED = 3
#: Ends every text and precedes the first byte; no UTF-8 text holds it.
END = b"\xff"
BETWEEN_WORDS = re.compile(rb"[\x20\x09-\x0D\xff]")
WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Of the word keys: an odd number, its inverse modulo 2^64, and a random number for each byte.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
LETTERS = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
SLICE_BYTES = 1_000_000
ROWS_PER_BATCH = 100_000
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
HALF = math.log(0.5)
TABLE = 4096
#: Log gamma at n + 1/2 and at n + 1.
LOG_GAMMA_HALF = math.lgamma(0.5) + np.concatenate([[0], np.cumsum(np.log(np.arange(TABLE - 1) + 0.5))])
LOG_GAMMA_ONE = np.concatenate([[0], np.cumsum(np.log(np.arange(1, TABLE)))])


# ---------------------------------------------------------------- context trees

def log_gamma(whole: np.ndarray, table: np.ndarray, rest: float) -> np.ndarray:
    """Log gamma at ``whole + rest``: from ``table`` where it reaches, beyond it by Stirling's series."""
    x = whole + rest
    series = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x)
    return np.where(whole < TABLE, table[np.minimum(whole, TABLE - 1).astype(np.int64)], series)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a Krichevsky-Trofimov counter gives to all that it has seen."""
    seen = log_gamma(zeros, LOG_GAMMA_HALF, 0.5) + log_gamma(ones, LOG_GAMMA_HALF, 0.5)
    return seen - log_gamma(zeros + ones, LOG_GAMMA_ONE, 1.0) - math.log(math.pi)


class Level:
    """The decisions of one depth: ``node`` is the context, nearest byte first, then the decision.

    Decisions of a byte are numbered 1 to 255, as in a heap. ``below`` is the log
    probability that longer contexts give to the same data, None at full depth.
    """

    def __init__(self, node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None):
        self.node, self.zeros, self.ones = node, zeros, ones
        estimate = log_estimate(zeros, ones)
        self.weighted = estimate if below is None else HALF + np.logaddexp(estimate, below)
        #: Weight of this depth against all longer contexts.
        self.share = np.exp(estimate + (0 if below is None else HALF) - self.weighted)

    def parents(self) -> np.ndarray:
        """The same decisions in contexts shorter by a byte."""
        return self.node >> 16 << 8 | self.node & 255

    def up(self) -> Level:
        node, place = np.unique(self.parents(), return_inverse=True)
        return Level(node, *(np.bincount(place, values, len(node)) for values in (self.zeros, self.ones, self.weighted)))

    def mixed(self, above: np.ndarray) -> np.ndarray:
        """Adds this depth to the mix of shorter contexts.

        Rows of ``above``: the chance of a zero mixed so far, the weight left for
        longer contexts, and the estimate of the longest context seen. A context
        without training data leaves the mix as it is.
        """
        total = self.zeros + self.ones
        estimate = (self.zeros + 0.5) / (total + 1)
        share = np.where(total > 0, self.share, 0)
        return np.stack([above[0] + above[1] * share * estimate, above[1] * (1 - share), np.where(total > 0, estimate, above[2])])


NOTHING = np.array([[0.0], [1.0], [0.5]])


def decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight nodes of each gram at full depth, and what was decided there."""
    bit = np.arange(8)[:, None]
    byte = grams & 255
    return grams >> 8 << 8 | 1 << bit | byte >> 8 - bit, byte >> 7 - bit & 1


def levels(grams: np.ndarray, counts: np.ndarray, least: int) -> tuple[list[Level], np.ndarray, np.ndarray]:
    """Levels of the tree from full depth up to ``least``, and each gram's place and decisions in the first."""
    nodes, ones = decisions(grams)
    node, place = np.unique(nodes.ravel(), return_inverse=True)
    counts = np.broadcast_to(counts, ones.shape)
    tree = [Level(node, *(np.bincount(place, (counts * (ones == way)).ravel(), len(node)) for way in (0, 1)))]
    while len(tree) <= DEPTH - least:
        tree.append(tree[-1].up())
    return tree, place.reshape(ones.shape), ones


def mixed_down(tree: Iterable[Level], node: np.ndarray, mix: np.ndarray) -> np.ndarray:
    """The mix at ``node`` carried on through the levels of ``tree``, each a byte longer than the one before."""
    for level in tree:
        mix = level.mixed(mix[:, np.searchsorted(node, level.parents())])
        node = level.node
    return mix


def upper_mix(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray, depth: int) -> np.ndarray:
    """The mix of all contexts up to ``depth`` for the nodes there."""
    tree = [Level(node, zeros, ones, below)]
    for _ in range(depth):
        tree.append(tree[-1].up())
    return mixed_down(tree[-2::-1], tree[-1].node, tree[-1].mixed(NOTHING))


def gram_scores(grams: np.ndarray, counts: np.ndarray, node: np.ndarray, mix: np.ndarray) -> np.ndarray:
    """Log10 probability of each gram's last byte; ``mix`` belongs to ``node``, a byte shorter than ``SHARED``."""
    tree, place, ones = levels(grams, counts, SHARED)
    zero, rest, last = mixed_down(tree[::-1], node, mix)
    zero = (zero + rest * last)[place]
    return np.log10(np.where(ones == 1, 1 - zero, zero)).sum(axis=0)


# ---------------------------------------------------------------- texts

def packed(bytes_per_block: int):
    """Packs rows of id, text and a flag into blocks of about ``bytes_per_block``.

    The texts of a block are one string, lower-cased, each with ``END`` behind it.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            rows = pa.concat_arrays(held)
            texts = b"".join((text or b"").translate(LOWER) + END for text in rows.field(1).cast(pa.binary()).to_pylist())
            columns = {
                "block": [number],
                "ids": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.field(0)),
                "learn": [rows.field(2).to_pylist()],
                "size": [len(texts)],
                "texts": [pa.Codec("zstd", compression_level=6).compress(texts, asbytes=True)],
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            start = 0
            for at, length in enumerate(pc.binary_length(batch.column(1)).to_pylist()):
                size += length or 0
                if size >= bytes_per_block:
                    held.append(batch.slice(start, at + 1 - start).to_struct_array())
                    yield block()
                    number, held, size, start = number + 1, [], 0, at + 1
            if start < len(batch):
                held.append(batch.slice(start).to_struct_array())
        if held:
            yield block()

    return pack


def grams_of(before: bytes, part: bytes) -> np.ndarray:
    """For each byte of ``part``, its context, nearest byte first, and the byte itself as one long.

    Contexts don't reach into the text before: beyond an ``END`` there are only more of them.
    """
    data = np.frombuffer(before + part, np.uint8)
    grams, over = np.zeros(len(part), np.int64), np.zeros(len(part), bool)
    for back in range(1, DEPTH + 1):
        byte = data[DEPTH - back : len(data) - back]
        grams = grams << 8 | np.where(over, END[0], byte)
        over |= byte == END[0]
    return grams << 8 | data[DEPTH:]


def words_of(part: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A negative key for each word, and whether it is the end of a text, which is a word too.

    The key is a polynomial in the word's bytes, modulo 2^64, without its last bit.
    All words are summed up at once as parts of one long polynomial; a division
    by the power at its first byte then makes equal words equal.
    """
    data = np.frombuffer(part, np.uint8)
    solid, end = ~WHITE[data], data == END[0]
    first = end | solid & np.concatenate([[True], ~solid[:-1] | end[:-1]])
    starts, data = np.flatnonzero(first[solid]), data[solid]
    terms = LETTERS[data] * np.cumprod(np.full(len(data), BASE))
    sums = np.add.reduceat(terms, starts) if len(starts) else terms
    keys = sums * np.cumprod(np.full(len(data), BASE_INVERSE))[starts]
    return ~(keys >> np.uint64(1)).astype(np.int64), data[starts] == END[0]


class Keys:
    """Keys of all grams or words of a slice, in order, with the text that each is in."""

    def __init__(self, keys: np.ndarray, ends: np.ndarray, text: int):
        self.place, self.distinct = pd.factorize(keys)
        #: Texts are numbered within their block; one goes on until its ``END``.
        self.text = text + np.cumsum(ends) - ends


def slices(size: int, texts: bytes) -> Iterator[tuple[Keys, Keys]]:
    """Grams and words of a block, a few megabytes of text at a time. No slice cuts a word."""
    whole = pa.decompress(texts, size, "zstd", asbytes=True)
    start, text, before = 0, 0, END * DEPTH
    while start < size:
        cut = BETWEEN_WORDS.search(whole, start + SLICE_BYTES)
        part = whole[start : cut.end() if cut else size]
        yield Keys(grams_of(before, part), np.frombuffer(part, np.uint8) == END[0], text), Keys(*words_of(part), text)
        text += part.count(END)
        before = (before + part[-DEPTH:])[-DEPTH:]
        start += len(part)


def counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in rising order and their summed counts."""
    keys, place = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([part[1] for part in parts]), len(keys))


def block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every gram and word of a block once, with how often its training texts hold it."""
    for batch in batches:
        for row in batch.to_pylist():
            learn = np.array(row["learn"], float)
            parts = [(np.zeros(0, np.int64), np.zeros(0))]
            for both in slices(row["size"], row["texts"]):
                parts += [(one.distinct, np.bincount(one.place, learn[one.text], len(one.distinct))) for one in both]
                if sum(len(keys) for keys, _ in parts[1:]) > len(parts[0][0]):
                    parts = [counted(parts)]
            keys, counts = counted(parts)
            for start in range(0, len(keys), ROWS_PER_BATCH):
                part = slice(start, start + ROWS_PER_BATCH)
                block = np.full(len(keys[part]), row["block"], np.int64)
                yield pa.RecordBatch.from_pydict({"block": block, "key": keys[part], "n": counts[part].astype(np.int64)})


def scorer(train_tokens: int, train_words: int):
    """A function that scores the texts of a block by the values of its grams and the training counts of its words."""

    def score(blocks: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        values = values.sort_values("key")
        keys, value = np.append(values["key"].to_numpy(np.int64), np.iinfo(np.int64).max), np.append(values["value"].to_numpy(float), 0)
        found = []
        for row in blocks.itertuples():
            sums = np.zeros((5, len(row.ids)))
            for grams, words in slices(row.size, row.texts):
                at = np.searchsorted(keys, words.distinct)
                count = np.where(keys[at] == words.distinct, value[at], 0)
                base = np.log10((count + 0.5) / (train_tokens + 0.5 * (train_words + 1)))
                for of, each in enumerate((np.ones(len(at)), count > 0, base)):
                    sums[of] += np.bincount(words.text, each[words.place], len(row.ids))
                each = value[np.searchsorted(keys, grams.distinct)]
                sums[3] += np.bincount(grams.text, each[grams.place], len(row.ids))
                sums[4] += np.bincount(grams.text, minlength=len(row.ids))
            sums[4] = -sums[3] / math.log10(2) / sums[4]
            columns = dict(zip(("n_tokens", "n_known", "base_score", "score", "bits_per_byte"), sums))
            found.append(pd.DataFrame({"id": row.ids, **columns}).astype({"n_tokens": "int64", "n_known": "int64"}))
        return pd.concat(found)

    return score


# ---------------------------------------------------------------- the model on Spark

def gram_values(counts: DataFrame, grams_per_task: int) -> DataFrame:
    """``key`` and ``value``, its log10 probability, for every gram of ``counts`` (key, n).

    Contexts that share their last three bytes are weighted together. Their
    totals meet in contexts of two bytes, of which UTF-8 text has a few ten
    thousand at most; the driver mixes those and sends them to all.
    """
    spark = counts.sparkSession
    tasks = max(1, -(-counts.count() // grams_per_task))
    root = F.shiftright("key", 8 * (DEPTH + 1 - SHARED))
    parts = counts.withColumn("part", F.pmod(F.xxhash64(root), F.lit(tasks))).groupBy("part")

    def totals(rows: pd.DataFrame) -> pd.DataFrame:
        top = levels(rows["key"].to_numpy(), rows["n"].to_numpy(), SHARED)[0][-1]
        return pd.DataFrame({"node": top.parents(), "zeros": top.zeros, "ones": top.ones, "below": top.weighted})

    sums = parts.applyInPandas(totals, "node long, zeros double, ones double, below double").groupBy("node")
    upper = sums.agg(*[F.sum(name).alias(name) for name in ("zeros", "ones", "below")]).toArrow().sort_by("node")
    columns = [column.to_numpy() for column in upper.columns]
    shared = spark.sparkContext.broadcast((columns[0], upper_mix(*columns, SHARED - 1) if len(upper) else None))

    def values(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy()
        return pd.DataFrame({"key": keys, "value": gram_scores(keys, rows["n"].to_numpy(), *shared.value)})

    return parts.applyInPandas(values, "key long, value double")


def text_scores(
    docs: DataFrame, doc_id: str, text: str, learn: Column, bytes_per_block: int = 64_000_000, grams_per_task: int = 100_000
) -> DataFrame:
    """Log10 probability of every text, learnt from the rows where ``learn`` holds.

    Returns the id, ``n_tokens`` (words and the end of the text), ``n_known``
    (those that occur in training texts), ``train_tokens``, ``base_score`` (tokens
    drawn independently, by smoothed frequency), ``score`` (the byte model; it
    includes the end, so that the probabilities of all texts add up to one) and
    ``bits_per_byte``, the code length that the score stands for.

    A-Z count as lower case. A null text is empty. Each row is scored on its own,
    repeated rows too, and counts in training as often as it occurs. Without any
    training text every byte has a chance of 1/256. Other columns play no part.
    Words are told apart by 63 bits of a hash.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    kind = rows.schema["id"].dataType.simpleString()
    blocks = rows.mapInArrow(
        packed(bytes_per_block), f"block long, ids array<{kind}>, learn array<boolean>, size long, texts binary"
    )
    blocks = saved(blocks, "text-blocks")
    asked = saved(blocks.mapInArrow(block_keys, "block long, key long, n long"), "text-keys")
    counts = saved(asked.groupBy("key").agg(F.sum("n").alias("n")), "key-counts")
    # Words without a row are unknown.
    words = counts.where("key < 0 and n > 0").select("key", F.col("n").cast("double").alias("value"))
    train_tokens, train_words = words.agg(F.coalesce(F.sum("value"), F.lit(0)).cast("long"), F.count("*")).head()
    values = gram_values(counts.where("key >= 0"), grams_per_task).unionByName(words)
    # Single precision halves what goes back, and is about a ten-millionth off.
    answers = asked.select("block", "key").join(values.select("key", F.col("value").cast("float")), "key")
    result = blocks.select("block", "ids", "size", "texts").groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        scorer(train_tokens, train_words), f"id {kind}, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    )
    total = F.lit(train_tokens).cast("long").alias("train_tokens")
    return result.select(F.col("id").alias(doc_id), "n_tokens", "n_known", total, "base_score", "score", "bits_per_byte")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them; the others are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 5) == 1
    scores = text_scores(docs, "doc_id", "text", ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
