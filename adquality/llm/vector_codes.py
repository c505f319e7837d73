"""Short codes for vectors: each part of a vector becomes the number of a codebook's nearest entry.

Codebooks are learnt by Lloyd's method with members that stay where they are. The
parts of all vectors lie partitioned by position, entry and a salt. Owners average
the parts they hold into the new entry. Then every part looks for its nearest entry
again, and only those that change entry go through the next shuffle. As parts settle,
the shuffles shrink. Salts spread an entry over many owners, however crowded it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adquality.llm.common import read_table
from adquality.llm.nearest import products
from adquality.session import checkpoint_root, saved

#: After so many rounds the members are written to the shared folder, which keeps recovery short.
ROUNDS_PER_CHECKPOINT = 8


def whole_vectors(table: DataFrame, vector: str, vec_id: str, parts: int, scale: int) -> tuple[DataFrame, int]:
    """The rows that take part, with the vector's components as whole numbers floor(scale * x), and their number.

    Rows without an id, without a vector, or with a component that is null, NaN or
    infinite don't, nor do those whose length differs from the commonest one that
    ``parts`` divides. Components are held within a range whose squares can be
    summed in 64 bits, 32768 for vectors of 64 components at a scale of 4096.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = table.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & finite)
    size = F.size(vector)
    common = rows.where((size > 0) & (size % parts == 0)).groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    dims = (common.head() or [0])[0]
    most = F.lit(int(2**30 / max(dims, 1) ** 0.5))
    whole = F.transform(vector, lambda x: F.greatest(-most, F.least(most, F.floor(x.cast("double") * scale))))
    return rows.where(size == dims).withColumn(vector, whole), dims


def components(vectors: pa.ListArray, parts: int) -> np.ndarray:
    """A batch of vectors as numbers by vector, part and place in the part."""
    return vectors.flatten().to_numpy().reshape(len(vectors), parts, -1)


def nearest_entry(members: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The entry nearest to each member, the first of equally near ones."""
    return ((entries**2).sum(axis=1) - 2 * products(members, entries)).argmin(axis=1)


# ---------------------------------------------------------------- resident members

def owner(key: tuple[int, int, int]) -> int:
    """The partition, before the division by their number, that owns a position, entry and salt."""
    position, entry, salt = key
    return ((salt * 1009 + position) * 4099 + entry) * 0x9E3779B1 % 2**32 >> 8


def dealt(codebooks: np.ndarray, salts: int):
    """Blocks of parts by position, nearest entry and salt, from batches of vectors; each batch has one salt."""

    def deal(number: int, batches: Iterator[bytearray]) -> Iterator[tuple]:
        for at, batch in enumerate(batches):
            whole = np.frombuffer(batch, np.int64).reshape(-1, len(codebooks), codebooks.shape[2])
            for position, book in enumerate(codebooks):
                yield from split(position, (number * 31 + at) % salts, np.ascontiguousarray(whole[:, position]), book)

    return deal


def split(position: int, salt: int, members: np.ndarray, book: np.ndarray) -> Iterator[tuple]:
    entry = nearest_entry(members, book)
    for found in np.unique(entry).tolist():
        yield (position, found, salt), members[entry == found]


def reassigned(codebooks: np.ndarray):
    """The blocks of an owner under new codebooks, with a mark for those that stay."""

    def assign(blocks: Iterator[tuple]) -> Iterator[tuple]:
        held: dict[tuple, list[np.ndarray]] = {}
        for key, members in blocks:
            held.setdefault(key, []).append(members)
        for key, members in held.items():
            position, entry, salt = key
            for new, part in split(position, salt, np.concatenate(members), codebooks[position]):
                yield new, (new == key, part)

    return assign


def entry_sums(shape: tuple[int, int, int]):
    """Sums and, in a last column, counts of the members by position and entry."""

    def add(blocks: Iterator[tuple]) -> Iterator[np.ndarray]:
        sums = np.zeros((*shape[:2], shape[2] + 1), np.int64)
        for (position, entry, _), members in blocks:
            sums[position, entry, :-1] += members.sum(axis=0)
            sums[position, entry, -1] += len(members)
        yield sums

    return add


def moved(members: RDD, codebooks: np.ndarray, keep: bool) -> tuple[RDD, RDD]:
    """The members under new codebooks, and the stored blocks behind them; only those that change entry are shuffled."""
    blocks = members.mapPartitions(reassigned(codebooks), preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    if keep:
        blocks.checkpoint()
    stay = blocks.filter(lambda block: block[1][0]).mapValues(lambda block: block[1])
    # A plain map, so that Spark doesn't take these to be in their owner's partition already.
    go = blocks.mapPartitions(lambda found: ((key, part) for key, (stays, part) in found if not stays))
    return stay.union(go.partitionBy(members.getNumPartitions(), owner)), blocks


def learnt_codebooks(vectors: DataFrame, vector: str, first: np.ndarray, rounds: int, rows_per_owner: int) -> np.ndarray:
    """Codebooks after ``rounds`` of assigning every part and averaging every entry.

    An entry becomes floor(sum / count) of its members; one without members stays as it is.
    """
    spark = vectors.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    owners = max(spark.sparkContext.defaultParallelism, -(-vectors.count() // rows_per_owner))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_pydict({"rows": [components(batch.column(0), 1).tobytes()]})

    packed = vectors.select(vector).mapInArrow(pack, "rows binary").rdd.map(lambda row: row[0])
    codebooks, stored = first, []
    members = packed.mapPartitionsWithIndex(dealt(codebooks, owners)).partitionBy(owners, owner)
    for number in range(1, rounds + 1):
        sums = members.mapPartitions(entry_sums(codebooks.shape)).treeReduce(np.add)
        counts = sums[:, :, -1:]
        codebooks = np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks)
        if number < rounds:
            members, blocks = moved(members, codebooks, number % ROUNDS_PER_CHECKPOINT == 0)
            stored.append(blocks)
        # The sums above have stored the newest blocks, so those before them are not read again.
        for blocks in stored[:-2]:
            blocks.unpersist()
        del stored[:-2]
    for blocks in stored:
        blocks.unpersist()
    return codebooks


# ---------------------------------------------------------------- codes

def encoded(codebooks: np.ndarray):
    """Batches of vectors with their code and its squared distance; the vector is the last column."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = components(batch.column(batch.num_columns - 1), len(codebooks))
            codes = np.stack([nearest_entry(parts[:, at], book) for at, book in enumerate(codebooks)], axis=1)
            chosen = codebooks[np.arange(len(codebooks)), codes]
            columns = batch.columns[:-1] + [
                pa.array([code.tobytes().hex() for code in codes.astype(np.uint8)], pa.string()),
                pa.array(((parts - chosen) ** 2).sum(axis=(1, 2)), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "code", "error"])

    return encode


def vector_codes(
    table: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", keep: tuple[str, ...] = (), parts: int = 8,
    entries: int = 16, rounds: int = 6, scale: int = 4096, rows_per_owner: int = 100_000,
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, the columns to ``keep``, ``code`` and ``error`` of each vector, and the codebooks.

    A code is the number of an entry for each part, two hexadecimal digits each;
    the error is the squared distance from the vector to its entries. Codebooks
    start as the parts of the vectors with the smallest ids (of equal ids, the
    smallest vectors) and have at most 256 ``entries``; fewer vectors make fewer
    entries. Repeated rows count each time. ``whole_vectors`` says which rows take
    part; without any, the result is empty.
    """
    vectors, dims = whole_vectors(table, vector, vec_id, parts, scale)
    first = vectors.select(vec_id, vector).orderBy(vec_id, vector).limit(entries).collect()
    codebooks = np.array([row[1] for row in first], np.int64).reshape(len(first), parts, dims // parts).transpose(1, 0, 2)
    if first:
        codebooks = learnt_codebooks(vectors, vector, codebooks, rounds, rows_per_owner)
    rows = vectors.select(vec_id, *keep, vector)
    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields[:-1]]
    return rows.mapInArrow(encoded(codebooks), ", ".join([*fields, "code string", "error long"])), codebooks


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of all vectors with its label, and a digest of the codebooks."""
    codes, codebooks = vector_codes(read_table(spark, folder, "embeddings"), keep=("label",))
    codes = saved(codes, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    result = codes.join(labels, F.col("label").eqNullSafe(F.col("of")))
    return result.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
