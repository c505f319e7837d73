"""Exact top-k search by inner product, as tiled matrix products.

Vectors are packed into shards and queries into blocks. Each pair of a block
and a shard is one matrix product, from which every query keeps its best few.
The short lists are merged in a tree, so no task sees more than a fan-in of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adquality.llm.common import read_table
from adquality.session import saved

PACKED = "part long, dims long, ids binary, vectors binary"
LISTS = "block long, dims long, shard long, queries binary, ids binary, scores binary"
NO_SCORE = -np.iinfo(np.int64).max


def whole_vectors(table: DataFrame, vector: str, vec_id: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` with whole components floor(scale * x).

    Rows without an id, without a vector, or with a component that is null, NaN
    or infinite take no part. Of rows with one id, the smallest vector counts.
    """
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = table.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & usable)
    return rows.groupBy(F.col(vec_id).cast("long").alias("id")).agg(F.min(values).alias("vector"))


def packed(vectors: DataFrame, rows_per_part: int) -> DataFrame:
    """Vectors dealt by hash into parts of about ``rows_per_part``, each one row of bytes per length of vector."""
    parts = max(1, -(-vectors.count() // rows_per_part))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        return pd.DataFrame(
            {
                "part": rows["part"].iloc[:1],
                "dims": rows["dims"].iloc[:1],
                "ids": [rows["id"].to_numpy(np.int64).tobytes()],
                "vectors": [np.stack(rows["vector"].to_numpy()).astype(np.int64).tobytes()],
            }
        )

    part = F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")
    dims = F.size("vector").cast("long").alias("dims")
    return vectors.where(F.size("vector") > 0).select("id", "vector", part, dims).groupBy("part", "dims").applyInPandas(pack, PACKED)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in floating point where that is exact."""
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if reach < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ``k`` highest scores with their ids, ties to the smaller id.

    ``ids`` is one row for all, in rising order, or a row for each row of scores.
    """
    if scores.shape[1] > 4 * k:
        cut = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        width = int((scores >= cut[:, None]).sum(axis=1).max())
        order = np.argsort(scores < cut[:, None], axis=1, kind="stable")[:, :width]
        scores = np.take_along_axis(scores, order, 1)
        ids = ids[order] if ids.ndim == 1 else np.take_along_axis(ids, order, 1)
    ids = np.broadcast_to(ids, scores.shape)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def tile_lists(k: int):
    """The top lists of each pair of a query block and a shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_pylist():
                dims = tile["dims"]
                wanted = np.frombuffer(tile["query_ids"], np.int64)
                ids = np.frombuffer(tile["ids"], np.int64)
                scores = products(
                    np.frombuffer(tile["queries"], np.int64).reshape(-1, dims),
                    np.frombuffer(tile["vectors"], np.int64).reshape(-1, dims),
                )
                scores[wanted[:, None] == ids[None, :]] = NO_SCORE
                top, top_ids = best(scores, ids, k)
                row = {
                    "block": tile["block"],
                    "dims": dims,
                    "shard": tile["part"],
                    "queries": tile["query_ids"],
                    "ids": padded(top_ids, k, 0).tobytes(),
                    "scores": padded(top, k, NO_SCORE).tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row])

    return search


def padded(lists: np.ndarray, k: int, value: int) -> np.ndarray:
    return np.pad(lists, ((0, 0), (0, k - lists.shape[1])), constant_values=value).astype(np.int64)


def merged(k: int):
    """One top list per query from the lists of several shards."""

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        lists = {
            name: np.concatenate([np.frombuffer(one, np.int64).reshape(-1, k) for one in rows[name]], axis=1)
            for name in ("scores", "ids")
        }
        scores, ids = best(lists["scores"], lists["ids"], k)
        out = rows.iloc[:1].copy()
        out["scores"], out["ids"] = [scores.tobytes()], [ids.tobytes()]
        return out

    return merge


def top_k(
    table: DataFrame,
    queries: Column,
    k: int,
    vector: str = "embedding",
    vec_id: str = "vec_id",
    scale: int = 256,
    rows_per_shard: int = 8192,
    queries_per_block: int = 2048,
    fan_in: int = 16,
) -> DataFrame:
    """For each row where ``queries`` holds, the ``k`` other rows of the highest inner product.

    ``queries`` is a condition on the column ``id``. Returns query_id, rank from
    1, vec_id and score; fewer than ``k`` rows if there are fewer candidates.
    Ties go to the smaller id. Only vectors of equal length are compared.
    """
    vectors = saved(whole_vectors(table, vector, vec_id, scale), "search-vectors")
    shards = saved(packed(vectors, rows_per_shard), "search-shards")
    blocks = packed(vectors.where(queries), queries_per_block).select(
        F.col("part").alias("block"), F.col("dims").alias("_dims"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    )
    blocks = saved(blocks, "search-queries")
    n_blocks = (blocks.agg(F.max("block")).head()[0] or 0) + 1
    tiles = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<long>")))
    tiles = tiles.repartition("part", "block").join(
        blocks.withColumnRenamed("block", "_block"), (F.col("block") == F.col("_block")) & (F.col("dims") == F.col("_dims"))
    )
    lists = tiles.select("block", "dims", "part", "query_ids", "queries", "ids", "vectors").mapInArrow(tile_lists(k), LISTS)
    n_shards = (shards.agg(F.max("part")).head()[0] or 0) + 1
    while n_shards > 1:
        lists = (
            lists.withColumn("shard", F.floor(F.col("shard") / fan_in).cast("long"))
            .groupBy("block", "dims", "shard")
            .applyInPandas(merged(k), LISTS)
        )
        n_shards = -(-n_shards // fan_in)

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                asked = np.repeat(np.frombuffer(row.queries, np.int64), k)
                found = pd.DataFrame(
                    {
                        "query_id": asked,
                        "rank": np.tile(np.arange(1, k + 1, dtype=np.int32), len(asked) // k),
                        "vec_id": np.frombuffer(row.ids, np.int64),
                        "score": np.frombuffer(row.scores, np.int64),
                    }
                )
                yield found[found["score"] != NO_SCORE]

    return lists.mapInPandas(unpacked, "query_id long, rank int, vec_id long, score long")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, against all others."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("id") % 50 == 0, k=5)
