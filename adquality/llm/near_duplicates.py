"""Similarity join of documents on word shingles, with signature trees.

Two documents link if the Jaccard similarity of their shingle sets reaches a
threshold. The join finds every link's component in three steps:

1. Sets that similar share a shingle among the first few of any fixed order.
   Documents are grouped by those shingles, with common ones last in the order.
2. Within a group, a signature tree weeds out pairs: its nodes hold the
   combined bitmaps and the range of sizes of the documents below them, which
   bound the overlap of any pair from two nodes. What is left ties documents
   into clusters that hold every link.
3. Each cluster gets its documents' whole sets, and another tree walk with
   exact counts at the leaves decides the links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adquality.llm.common import hides_other_columns, lists_of, read_table, struct_of, unused_name, utf8
from adquality.operators.linking import connected_components
from adquality.session import saved


@dataclass(frozen=True)
class Likeness:
    """When documents link: ``percent`` of shingles of ``words`` words in common.

    The ``common_keys`` most frequent shingles come last in the order. Clusters
    of over ``tile`` documents are compared tile by tile.
    """

    words: int = 5
    percent: int = 80
    common_keys: int = 50_000
    common_from: int = 25
    tile: int = 512

    def enough(self, overlap: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether an overlap reaches the threshold for sets of these sizes."""
        return (100 + self.percent) * overlap >= self.percent * (left + right)

    def prefix(self, size: int) -> int:
        """So many first shingles of a set hold one of any set that links with it."""
        return size - -(-self.percent * size // 100) + 1


def shingles(text: bytes, words: int) -> np.ndarray:
    """Hashes of the distinct runs of ``words`` words, in rising order.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text
    with fewer words has them all as one shingle, a text without words none.
    """
    found = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    if not width:
        return hashes
    places = len(found) - width + 1
    mixed = np.full(places, width, np.uint64)
    for offset in range(width):
        mixed = (mixed ^ hashes[offset : offset + places]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed.sort()
    return mixed[np.append(True, mixed[1:] != mixed[:-1])]


def among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in ``known``, which is in rising order."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def bitmap(hashes: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap of ``bits`` bits, a power of two, as longs."""
    flags = np.zeros(bits, np.uint8)
    flags[(hashes & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(flags, bitorder="little").view("<u8")


def bitmap_bits(size: int, per_shingle: int) -> int:
    """The least power of two from 64 with ``per_shingle`` bits for each shingle."""
    return max(64, 1 << (size * per_shingle - 1).bit_length())


class SignatureTree:
    """Documents in order of size; every ``fan`` neighbours share a parent.

    Level 0 are the documents. A node knows the bits any of its documents has,
    their least and largest size, and the most shingles of one that share a bit.
    """

    fan = 4

    def __init__(self, documents: np.ndarray, sizes: np.ndarray, bits: np.ndarray):
        order = np.argsort(sizes, kind="stable")
        self.documents = documents[order]
        bits, low = bits[order], sizes[order]
        high, slack = low, low - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, low, high, slack)]
        while len(bits) > 1:
            starts = np.arange(0, len(bits), self.fan)
            bits = np.bitwise_or.reduceat(bits, starts)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            slack = np.maximum.reduceat(slack, starts)
            self.levels.append((bits, low, high, slack))

    def groups(self, labels: np.ndarray) -> list[np.ndarray]:
        """Each node's component at every level, -1 where its documents are in several."""
        found = [labels[self.documents]]
        for bits, *_ in self.levels[1:]:
            starts = np.arange(0, len(found[-1]), self.fan)
            low, high = np.minimum.reduceat(found[-1], starts), np.maximum.reduceat(found[-1], starts)
            found.append(np.where(low == high, low, -1))
        return found


def possible(like: Likeness, left: tuple, right: tuple, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Whether nodes ``at`` of one level and ``to`` of another can hold a link, by sizes and largest overlap."""
    (bits, low, high, slack), (bits_, low_, high_, slack_) = left, right
    fit = (100 * high[at] >= like.percent * low_[to]) & (100 * high_[to] >= like.percent * low[at])
    kept = np.flatnonzero(fit)
    shared = np.bitwise_count(bits[at[kept]] & bits_[to[kept]]).sum(axis=1, dtype=np.int64)
    most = shared + np.minimum(slack[at[kept]], slack_[to[kept]])
    fit[kept] = like.enough(most, low[at[kept]], low_[to[kept]])
    return fit


def pairs(like: Likeness, one: SignatureTree, two: SignatureTree, labels: np.ndarray, most: int = 200_000) -> Iterator[np.ndarray]:
    """Pairs of documents from two trees that may link and aren't in one component yet.

    Both trees are walked down together, a level at a time, in batches of
    at most about ``most`` pairs of nodes. ``labels`` may change between batches.
    """
    depth = max(len(one.levels), len(two.levels)) - 1
    todo = [(depth, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, at, to = todo.pop()
        if len(at) > most:
            half = len(at) // 2
            todo += [(level, at[half:], to[half:]), (level, at[:half], to[:half])]
            continue
        left, right = min(level, len(one.levels) - 1), min(level, len(two.levels) - 1)
        mine, theirs = one.groups(labels)[left][at], two.groups(labels)[right][to]
        apart = (mine != theirs) | (mine < 0)
        at, to = at[apart], to[apart]
        fit = possible(like, one.levels[left], two.levels[right], at, to)
        at, to = at[fit], to[fit]
        if not len(at):
            continue
        if not level:
            yield np.stack([one.documents[at], two.documents[to]], axis=1)
            continue
        for tree, depth_of, is_left in ((one, left, True), (two, right, False)):
            if depth_of == level:
                count = len(tree.levels[level - 1][0])
                child = (at if is_left else to)[:, None] * tree.fan + np.arange(tree.fan)
                row, column = np.nonzero(child < count)
                at, to = (child[row, column], to[row]) if is_left else (at[row], child[row, column])
        todo.append((level - 1, at, to))


def linked(like: Likeness, sizes: np.ndarray, bits: list[np.ndarray], check: Callable | None) -> np.ndarray:
    """A component number for each document.

    ``check(document, others)`` tells exactly which others link with a document;
    without it, documents link if their bitmaps allow it. Bitmaps are as long as
    their documents' sizes ask for; a document is compared with those of equal
    length, and with those of double length folded to its own.
    """
    labels = np.arange(len(sizes))

    def tie(document: int, others: np.ndarray) -> None:
        others = others[labels[others] != labels[document]]
        if check is not None and len(others):
            others = others[check(document, others)]
        if len(others):
            joined = np.append(labels[others], labels[document])
            labels[np.isin(labels, joined)] = joined.min()

    lengths = np.array([len(one) for one in bits])
    for length in np.unique(lengths):
        own, double = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        mine = np.stack([bits[at] for at in own])
        both = np.concatenate([own, double])
        folded = np.stack([bits[at][:length] | bits[at][length:] for at in double]) if len(double) else mine[:0]
        one = SignatureTree(own, sizes[own], mine)
        two = SignatureTree(both, sizes[both], np.concatenate([mine, folded]))
        # A few documents are first compared with all, so that large groups of copies are joined early.
        for hub in one.documents[np.linspace(0, len(own) - 1, min(len(own), 8)).astype(np.int64)] if len(own) > 16 else ():
            at = np.flatnonzero(one.documents == hub)
            to = np.arange(len(two.documents))
            fit = possible(like, one.levels[0], two.levels[0], np.repeat(at, len(to)), to)
            tie(hub, two.documents[fit])
        for batch in pairs(like, one, two, labels):
            batch = batch[np.argsort(batch[:, 0], kind="stable")]
            documents, starts = np.unique(batch[:, 0], return_index=True)
            for document, others in zip(documents, np.split(batch[:, 1], starts[1:])):
                tie(document, others)
    return labels


def may_link(like: Likeness, left: int, right: int, bits: bytes, bits_: bytes) -> bool:
    """The test of ``possible`` for just two documents."""
    low, high = sorted((left, right))
    if 100 * low < like.percent * high:
        return False
    maps = [int.from_bytes(one, "little") for one in (bits, bits_)]
    width = 8 * min(len(bits), len(bits_))
    maps = [one & ((1 << width) - 1) | one >> width for one in maps]
    slack = min(left - maps[0].bit_count(), right - maps[1].bit_count())
    return bool(like.enough((maps[0] & maps[1]).bit_count() + slack, left, right))


def key_batches(like: Likeness):
    """A quarter of each document's first shingles in order of their hashes.

    A common shingle is among them for a fixed share of the documents that have
    it, so they are enough to rank shingles by frequency.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text, like.words) for text in utf8(batch.column(0))]
            found = [one[: -(-like.prefix(len(one)) // 4)] for one in found if len(one)]
            flat = np.concatenate(found) if found else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(flat.view(np.int64))], ["key"])

    return keys


def text_key(text: str = "text") -> Column:
    """128 bits that stand for a text; null for a null one."""
    return F.unhex(F.md5(F.col(text).cast("binary")))


def signatures(docs: DataFrame, like: Likeness, common: np.ndarray, name: str) -> DataFrame:
    """``docs`` with a struct of each text's set: its id, size, bitmap and first shingles, common ones last."""

    @F.arrow_udf("node binary, size long, bits binary, keys array<long>")
    def sign(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = []
            for text in utf8(batch):
                found = shingles(text, like.words)
                if not len(found):
                    rows.append((None, 0, b"", np.zeros(0, np.int64)))
                    continue
                last = among(found, common)
                keys = np.concatenate([found[~last], found[last]])[: like.prefix(len(found))]
                bits = bitmap(found, bitmap_bits(len(found), 1))
                rows.append((xxhash.xxh3_128_digest(found.tobytes()), len(found), bits.tobytes(), keys.view(np.int64)))
            nodes, sizes, bits, keys = zip(*rows) if rows else ((), (), (), ())
            yield struct_of(
                node=pa.array(nodes, pa.binary()),
                size=pa.array(sizes, pa.int64()),
                bits=pa.array(bits, pa.binary()),
                keys=lists_of(list(keys), pa.int64()),
            )

    return docs.withColumn(name, sign("text"))


def cluster_links(like: Likeness):
    """Links between sets that share a key and may be similar, from rows in order of keys.

    Each task joins its links as it goes and gives each set once, with the
    smallest set it is tied to.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[bytes, bytes] = {}

        def root(node: bytes) -> bytes:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        def group(nodes: list[bytes], sizes: np.ndarray, bits: list[bytes]) -> None:
            roots = {root(node) for node in nodes} if len(nodes) < 64 else ()
            if len(roots) == 1:
                return
            if len(nodes) == 2:
                labels = np.array([0, 0 if may_link(like, *sizes.tolist(), *bits) else 1])
            else:
                labels = linked(like, sizes, [np.frombuffer(one, "<u8") for one in bits], None)
            firsts: dict[int, bytes] = {}
            for node, label in zip(nodes, labels.tolist()):
                low, high = sorted((root(firsts.setdefault(label, node)), root(node)))
                parents[high] = low

        def groups(table: pa.Table) -> None:
            keys = table["key"].to_numpy()
            nodes, bits = table["node"].to_pylist(), table["bits"].to_pylist()
            sizes = table["size"].to_numpy()
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                if end - start > 1:
                    group(nodes[start:end], sizes[start:end], bits[start:end])

        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key").to_numpy()
            ends = np.searchsorted(keys, keys[-1])
            if ends or (rest and rest[-1].column("key")[0].as_py() != keys[0]):
                groups(pa.Table.from_batches([*rest, batch.slice(0, ends)]))
                rest = []
            rest.append(batch.slice(ends))
        if rest:
            groups(pa.Table.from_batches(rest))
        tied = [(node, root(node)) for node in parents]
        tied = [(node, to) for node, to in tied if node != to]
        for at in range(0, len(tied), 10_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.binary()) for column in zip(*tied[at : at + 10_000])], ["node", "root"]
            )

    return link


def clusters(signed: DataFrame, like: Likeness) -> DataFrame:
    """``node`` and ``root`` of sets that may link, directly or by others.

    Most shingles are in one set only. They are dropped while a set is a single
    long; two sets that share the long at worst give a cluster too many.
    """
    sets = signed.where("node is not null").groupBy("node").agg(
        F.first("size").alias("size"), F.first("bits").alias("bits"), F.first("keys").alias("keys")
    )
    keys = sets.select(F.xxhash64("node").alias("short"), F.explode("keys").alias("key"))
    shared = keys.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1").select("key", "short")
    grouped = shared.join(sets.withColumn("_short", F.xxhash64("node")), F.col("short") == F.col("_short")).select(
        "key", "node", "size", "bits"
    )
    links = grouped.repartition("key").sortWithinPartitions("key").mapInArrow(cluster_links(like), "node binary, root binary")
    return connected_components(links, "similar-clusters")


def exact_links(docs: DataFrame, signed: DataFrame, clustered: DataFrame, like: Likeness) -> DataFrame:
    """Links that hold for whole sets, as ``node`` and ``root``, found cluster by cluster.

    Large clusters are dealt into parts by hash, and each two parts meet in one
    task, so a task holds at most twice ``tile`` sets or so.
    """
    counts = clustered.groupBy("root").agg(F.ceil(F.count("*") / like.tile).cast("int").alias("parts"))
    members = clustered.join(counts.withColumnRenamed("root", "_root"), F.col("root") == F.col("_root")).drop("_root")
    texts = signed.where("node is not null").groupBy("node").agg(F.min("text_key").alias("text_key"))
    members = members.join(texts.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node")).drop("_node")

    @F.arrow_udf("binary")
    def whole_set(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(text, like.words).tobytes() for text in utf8(texts)], pa.binary())

    one_each = docs.select("text", text_key().alias("_key")).join(members, F.col("_key") == F.col("text_key"))
    sets = one_each.groupBy("node", "root", "parts").agg(F.first("text").alias("text")).withColumn("set", whole_set("text"))
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), part)
    )
    tiles = sets.select("node", "root", "set", part.alias("part"), F.explode(others).alias("other")).select(
        "node", "root", "set", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )

    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        sets = [np.frombuffer(one, np.uint64) for one in rows["set"]]
        sizes = np.array([len(one) for one in sets])

        def check(document: int, others: np.ndarray) -> np.ndarray:
            flat = np.concatenate([sets[other] for other in others])
            mine = sets[document]
            starts = np.cumsum(sizes[others]) - sizes[others]
            overlap = np.add.reduceat(among(flat, mine).astype(np.int64), starts)
            return like.enough(overlap, sizes[document], sizes[others])

        labels = linked(like, sizes, [bitmap(one, bitmap_bits(len(one), 8)) for one in sets], check)
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "root": nodes[labels]})

    return tiles.groupBy("root", "low", "high").applyInPandas(decide, "node binary, root binary")


def with_classes(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """``docs`` with a struct column ``likeness``: n_shingles and ``class``, equal for linked documents.

    The class is the 128-bit hash of one of its sets. Texts with equal sets are
    always one class. A null text or one without words has no shingles and a
    null class: it links with nothing. A column already named ``likeness`` is
    replaced.
    """
    docs = docs.drop("likeness")
    frequent = (
        docs.select("text").mapInArrow(key_batches(like), "key long").groupBy("key").count()
        .where(F.col("count") >= like.common_from).orderBy(F.desc("count"), "key").limit(like.common_keys)
    )
    common = np.sort(np.array([row.key for row in frequent.collect()], np.int64).view(np.uint64))
    name = unused_name(docs, "signature")
    signed = signatures(docs.select("text"), like, common, name).select(f"{name}.*", text_key().alias("text_key"))
    signed = saved(signed.groupBy("text_key", "node").agg(*(F.first(c).alias(c) for c in ("size", "bits", "keys"))), "similar-sets")
    clustered = clusters(signed, like)
    classes = connected_components(exact_links(docs, signed, clustered, like), "similar-links")
    classed = signed.join(classes.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").select(
        F.col("text_key").alias("_key"),
        F.struct(F.col("size").alias("n_shingles"), F.coalesce("root", "node").alias("class")).alias("likeness"),
    )
    keyed = docs.withColumn(name, text_key())
    return keyed.join(classed, F.col(name) == F.col("_key"), "left").drop(name, "_key")


@hides_other_columns
def one_of_each(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """One document of each class, with its columns as they were: that of the smallest ``doc_id``, null last.

    Documents without shingles are in no class and all stay. Of rows that agree
    in id and text, one stays.
    """
    classed = saved(with_classes(docs, like), "similar-documents")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    row = F.struct(*(f"`{c}`" for c in docs.columns))
    best = classed.where("likeness.class is not null").groupBy("likeness.class").agg(F.min_by(row, order).alias("row"))
    rest = classed.where("likeness.class is null").select(*(f"`{c}`" for c in docs.columns))
    return best.select("row.*").unionByName(rest)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document: 85 % of its 4-word shingles in common with another."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    classed = with_classes(docs, Likeness(words=4, percent=85))
    found = classed.select("doc_id", "likeness.n_shingles", "likeness.class")
    least = found.groupBy("class").agg(F.min("doc_id").alias("component_id")).where("class is not null")
    return found.join(least.withColumnRenamed("class", "_class"), F.col("class") == F.col("_class"), "left").select(
        "doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
