"""Streaming sources: Parquet folders of captures or topic records, and Kafka topics."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adquality.functions.columns import event_time
from adquality.schema import CLICK_TOPIC, DISPLAY_TOPIC
from adquality.session import is_file

#: How far ahead of the wall clock a client's clock may run.
CLOCK_TOLERANCE_SECONDS = 3600


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``path`` with a fixed schema.

    ``path`` may be a folder, or one Parquet file; a file is read through its
    folder with a glob on its name, since file streams watch folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.option("recursiveFileLookup", "true").parquet(path)


def kafka_records(spark: SparkSession, bootstrap_servers: str, topics=(CLICK_TOPIC, DISPLAY_TOPIC),
                  starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Raw records of the ad topics from Kafka, in the same shape as the topic-record table.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def ahead_of_clock(tolerance: int = CLOCK_TOLERANCE_SECONDS) -> Column:
    """Whether an event's ``timestamp`` lies more than ``tolerance`` seconds in the future.

    One such event would carry the watermark past all others, which would then
    count as late in every window.
    """
    return F.col("timestamp") > F.unix_seconds(F.current_timestamp()) + tolerance


def with_event_time(events: DataFrame, delay: str) -> DataFrame:
    """``event_time`` from the epoch-second ``timestamp``, watermarked with ``delay``."""
    return events.withColumn("event_time", event_time("timestamp")).withWatermark("event_time", delay)
