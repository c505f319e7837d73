"""Batch readers for the captured click and display tables and the blocklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adquality.functions.columns import event_time
from adquality.schema import BLOCKLIST_SCHEMA, CAPTURE_SCHEMA, EVENT_COLUMNS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_capture(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A capture table with its fixed six columns, in capture order."""
    return read_table(spark, folder, name, CAPTURE_SCHEMA).select(*EVENT_COLUMNS)


def read_blocklist(spark: SparkSession, folder: str, name: str = "ip_blocklist") -> DataFrame:
    return read_table(spark, folder, name, BLOCKLIST_SCHEMA)


def with_event_time(events: DataFrame) -> DataFrame:
    """Adds ``event_time``, the UTC instant of the epoch-second ``timestamp``."""
    return events.withColumn("event_time", event_time("timestamp"))


def scan_capture(clicks: DataFrame, displays: DataFrame) -> DataFrame:
    """Both captures as one typed event table.

    ``role`` comes from the table a row was read from, never from ``eventType``;
    no row is dropped, merged or altered.
    """
    def tag(df: DataFrame, role: str) -> DataFrame:
        return df.select(F.lit(role).alias("role"), *EVENT_COLUMNS)

    return with_event_time(tag(clicks, "click").unionByName(tag(displays, "display")))
