"""Removal of lines that many documents share, such as menus and notices.

Counting is an aggregation over 128-bit hashes of lines. The lines found to be
common go into minimal perfect hash tables: a few bits a line place each hash
in compact arrays of fingerprints and counts. Documents then probe the arrays
where they are read, so neither texts nor lines are shuffled to be cleaned.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adquality.llm.common import read_table, struct_of, unused_name, utf8
from adquality.session import saved

MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def line_key(line: bytes) -> bytes:
    """A line without ASCII white space at its ends, A-Z in lower case."""
    return line.strip().lower()


def line_hashes(keys: list[bytes]) -> np.ndarray:
    """128-bit hashes as rows of two unsigned longs."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread longs from ``values``, different for each seed."""
    mixed = values ^ np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & int(MASK))
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


@dataclass
class PerfectHash:
    """A minimal perfect hash from distinct longs to 0 .. n-1.

    Level by level, keys that land alone on a bit of that level's bitmap claim
    it, and the others go on to the next level. A key's number is the count of
    claimed bits before its own.
    """

    levels: list[tuple[int, int]]
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, spread: float = 2.0) -> PerfectHash:
        levels, bitmaps, start = [], [], 0
        while len(keys):
            size = max(64, -(-int(len(keys) * spread) // 64) * 64)
            places = (mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            bitmaps.append(np.packbits(alone, bitorder="little").view("<u8"))
            levels.append((start, size))
            keys = keys[~alone[places]]
            start += size
        words = np.concatenate(bitmaps) if bitmaps else np.zeros(0, "<u8")
        claimed = np.bitwise_count(words).astype(np.int64)
        return cls(levels, words, np.cumsum(claimed) - claimed)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for a key that is not in the set."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (start, size) in enumerate(self.levels):
            place = (mixed(keys[left], level) % np.uint64(size)).astype(np.int64) + start
            word, bit = place >> 6, (place & 63).astype(np.uint64)
            hit = (self.words[word] >> bit) & np.uint64(1) == 1
            before = np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.ranks[word] + before)[hit]
            left = left[~hit]
        return found


def joint(keys: np.ndarray, fingerprints: np.ndarray, seed: int) -> np.ndarray:
    return keys + fingerprints * np.uint64(seed)


@dataclass
class LineIndex:
    """Fingerprints and document counts of common lines, in perfect-hash order."""

    seed: int
    places: PerfectHash
    fingerprints: np.ndarray
    documents: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray, documents: np.ndarray) -> LineIndex:
        # Lines with equal keys differ in their fingerprints, which then have a say in the key.
        seed = 0
        while len(np.unique(joint(keys, fingerprints, seed))) < len(keys):
            seed += 1
        keys = joint(keys, fingerprints, seed)
        places = PerfectHash.build(keys)
        order = np.argsort(places.find(keys))
        return cls(seed, places, fingerprints[order], documents[order].astype(np.uint32))

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """In how many documents each line is; 0 for lines that are not indexed."""
        place = self.places.find(joint(hashes[:, 0], hashes[:, 1], self.seed))
        known = place >= 0
        known[known] = self.fingerprints[place[known]] == hashes[known, 1]
        counts = np.zeros(len(hashes), np.int64)
        counts[known] = self.documents[place[known]]
        return counts


def distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each document's distinct lines that are not blank."""
    for batch in batches:
        keys: list[bytes] = []
        for text in utf8(batch.column(0)):
            keys += {line_key(line) for line in text.split(b"\n")} - {b""}
        hashes = line_hashes(keys).view("<i8")
        yield pa.RecordBatch.from_arrays([pa.array(hashes[:, 0]), pa.array(hashes[:, 1])], ["key", "mark"])


def common_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """Hashes of lines in at least ``min_documents`` rows of ``docs``, with that count."""
    lines = docs.select("text").mapInArrow(distinct_lines, "key long, mark long")
    return lines.groupBy("key", "mark").agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents)


def line_shards(common: DataFrame, lines_per_shard: int) -> DataFrame:
    """One row per shard: its number and its index as bytes.

    Lines are dealt by hash, so shards are even. The index of a shard takes
    about 13 bytes a line.
    """
    shards = max(1, -(-common.count() // lines_per_shard))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        unsigned = [rows[name].to_numpy(np.int64).view(np.uint64) for name in ("key", "mark")]
        index = LineIndex.build(*unsigned, rows["documents"].to_numpy())
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "index": [pickle.dumps(index, 5)]})

    shard = F.pmod(F.xxhash64("mark"), F.lit(shards)).cast("int").alias("shard")
    return common.select("*", shard).groupBy("shard").applyInPandas(build, "shard int, index binary")


def without_common_lines(
    docs: DataFrame, min_documents: int = 10, lines_per_shard: int = 4_000_000
) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and that column's name.

    The column is a struct of ``text`` without the lines that at least
    ``min_documents`` rows share, ``n_lines`` before and ``n_dropped``. Lines
    are compared without white space at their ends and in lower case; blank
    lines always stay. A null text stays null and counts as one empty line.
    Repeated rows count as documents of their own.

    The index reaches executors as broadcasts of one shard each, so at most
    ``lines_per_shard`` lines (about 50 MB). With more common lines than that,
    texts pass one shard after the other; the shards are disjoint, so the passes
    add up to the same result.
    """
    spark = docs.sparkSession
    name = unused_name(docs, "cleaned")
    common = saved(common_lines(docs, min_documents), "common-lines")
    shards = saved(line_shards(common, lines_per_shard), "line-index")
    numbers = sorted(row.shard for row in shards.select("shard").collect())
    cleaned = docs.withColumn(
        name,
        F.struct(
            "text",
            (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
            F.lit(0).cast("long").alias("n_dropped"),
        ),
    )
    for number in numbers:
        index = spark.sparkContext.broadcast(shards.where(F.col("shard") == number).head()["index"])
        if number != numbers[0]:
            cleaned = saved(cleaned, "cleaned-lines")
        dropped = probe(index)(F.col(name)["text"])
        cleaned = cleaned.withColumn(f"{name}_pass", dropped).withColumn(
            name,
            F.struct(
                F.col(f"{name}_pass.text").alias("text"),
                F.col(name)["n_lines"].alias("n_lines"),
                (F.col(name)["n_dropped"] + F.col(f"{name}_pass.n_dropped")).alias("n_dropped"),
            ),
        ).drop(f"{name}_pass")
    return cleaned, name


def probe(index):
    """A function of a text column that drops the lines found in the broadcast ``index``."""

    @F.arrow_udf("text string, n_dropped long")
    def drop(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: LineIndex = pickle.loads(index.value)
        for batch in texts:
            hashes = [line_hashes([line_key(line) for line in text.split(b"\n")]) for text in utf8(batch)]
            common = known.count(np.concatenate(hashes)) > 0 if hashes else np.zeros(0, bool)
            kept, dropped, start = [], [], 0
            for text, of in zip(utf8(batch), hashes):
                flags = common[start : start + len(of)]
                start += len(of)
                dropped.append(int(flags.sum()))
                if dropped[-1]:
                    text = b"\n".join(line for line, flag in zip(text.split(b"\n"), flags) if not flag)
                kept.append(text)
            whole = pa.array(kept, pa.binary()).cast(pa.string())
            yield struct_of(text=pc.if_else(batch.is_valid(), whole, None), n_dropped=pa.array(dropped, pa.int64()))

    return drop


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document before and after those shared by ten documents go, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned, name = without_common_lines(docs)
    result = F.col(name)
    return cleaned.select(
        "doc_id",
        F.coalesce(result["n_lines"], F.lit(1)).alias("n_lines"),
        result["n_dropped"].alias("n_dropped"),
        F.sha2(F.coalesce(result["text"], F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )
