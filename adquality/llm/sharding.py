"""A global shuffle of a corpus into training shards, in two passes.

The first pass scatters records by a seeded hash into buckets small enough for
a task's memory. The second shuffles each bucket with Fisher-Yates. Laid end to
end, the buckets are a uniform random order of all records, which is cut into
shards. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adquality.llm.common import read_table, unused_name, utf8_size


def shuffled_shards(
    records: DataFrame,
    key: list[str],
    size: Column,
    shards: int,
    seed: int = 17,
    bucket_bytes: int = 48 << 20,
) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, in an order that only the seed decides.

    Shards differ by one record at most, and the slots of a shard have no gaps.
    ``key`` are the columns whose hash scatters the records; they should tell
    records apart. Records with equal keys are legal and share a bucket. Nulls
    hash like any value. ``size`` estimates a record's bytes. An empty table
    gives an empty result. Columns of ``records`` named ``shard`` or ``slot``
    are replaced.
    """
    records = records.drop("shard", "slot")
    total, rows = records.agg(F.sum(size), F.count("*")).head()
    buckets = max(1, -(-(total or 0) // bucket_bytes))
    name = unused_name(records, "bucket")
    drawn = F.xxhash64(F.lit(seed), *key)
    bucket = F.pmod(drawn, F.lit(buckets)).cast("int")

    # The offsets are one row of two numbers per bucket: at most the corpus's
    # bytes / bucket_bytes rows, small enough to broadcast for any corpus.
    before = Window.orderBy(name).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        records.groupBy(bucket.alias(name))
        .agg(F.count("*").alias("n"))
        .select(name, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    scattered = records.withColumn(name, bucket).repartitionById(buckets, F.col(name))
    mixed = (
        scattered.sortWithinPartitions(name, F.xxhash64(F.lit(seed + 1), *key), *key)
        .groupBy(name)
        .agg(F.collect_list(F.struct(*(f"`{c}`" for c in records.columns))).alias("records"))
        .join(F.broadcast(offsets), name)
        .select("start", F.posexplode(F.shuffle("records", F.lit(seed))).alias("at", "record"))
    )
    place = F.col("start") + F.col("at")
    shard = F.floor(((place + 1) * shards - 1) / F.lit(max(rows, 1))).cast("int")
    return mixed.select("record.*", place.alias("_place"), shard.alias("shard")).select(
        *(f"`{c}`" for c in records.columns),
        "shard",
        (F.col("_place") - F.expr(f"(cast(shard as long) * {rows}) div {shards}")).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard under ``path``, records in slot order within each file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document after a global shuffle into 24 shards."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    sharded = shuffled_shards(docs, ["doc_id", "text"], utf8_size(F.col("text")) + 8, shards=24)
    return sharded.select(
        "doc_id",
        (utf8_size(F.col("text")) + 8).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
