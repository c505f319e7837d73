"""Text log sinks, and upserts of the blocklist and the CTR table.

Fraud logs hold one ``Event(type,uid,timestamp,ip,impressionId)`` line per
flagged event, one output per detector, replaced on every run. CTR logs hold
one bare double per line, one output per stage, and refuse to overwrite.
Outputs are parallel part files; nothing funnels through a single writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adquality.functions.columns import event_line, tumble_start
from adquality.functions.text import double_text
from adquality.session import checkpoint_root, saved


def write_fraud_text(detectors: dict[str, DataFrame], folder: str) -> None:
    """Writes each detector's lines to ``folder/detector=<name>``, replacing that output only.

    A detector that finds nothing leaves an empty output, not its old lines.
    """
    for name, flagged in detectors.items():
        flagged.select(event_line().alias("line")).write.mode("overwrite").text(f"{folder}/detector={name}")


def read_fraud_text(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folder).select("detector", F.col("value").alias("line"))


def write_ctr_text(ctr: DataFrame, folder: str) -> None:
    """Writes the CTR rows of each ``stage`` to ``folder/stage=<name>`` in one job.

    Fails, before writing anything, when the output already exists.
    """
    ctr.select("stage", double_text("ctr").alias("line")).write.mode("errorifexists").partitionBy("stage").text(folder)


def read_ctr_text(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.text(folder)
    if "stage" not in lines.columns:  # An output without rows has no folder of a stage.
        return spark.createDataFrame([], "stage string, line string")
    return lines.select("stage", F.col("value").alias("line"))


def new_blocklist_rows(blocklist: DataFrame, addresses: DataFrame, source: str = "analysis") -> DataFrame:
    """Rows for the addresses not already listed, each once.

    They are stamped with the least ``listed_at`` of the address, or with the run
    time if ``addresses`` has no such column.
    """
    listed_at = F.min("listed_at") if "listed_at" in addresses.columns else F.current_timestamp()
    fresh = addresses.where(F.col("ip").isNotNull()).groupBy("ip").agg(listed_at.alias("listed_at"))
    return fresh.join(blocklist.select("ip"), "ip", "left_anti").select(
        "ip", "listed_at", F.lit(source).alias("source"), F.lit(None).cast("string").alias("note"),
    )


def upsert_blocklist(spark: SparkSession, table: str, addresses: DataFrame, source: str = "analysis") -> int:
    """Adds the new ``addresses`` to the Parquet blocklist at ``table``; returns how many.

    Existing entries are kept unchanged and an address already listed is not
    added again, so running twice on the same input adds nothing. The new rows
    are materialized before they are appended, because the table they are
    checked against is the one being written.
    """
    current = spark.read.parquet(table)
    checkpoint_root(spark)
    rows = new_blocklist_rows(current, addresses, source).checkpoint(eager=True)
    n = rows.count()
    if n:
        rows.write.mode("append").parquet(table)
    return n


def write_ctr_table(ctr: DataFrame, table: str) -> None:
    """Writes CTR per user-minute as a table in parts of one hour each."""
    parts = ctr.withColumn("hour", tumble_start("window_start", 3600))
    parts.write.partitionBy("hour").mode("errorifexists").parquet(table)


def read_ctr_table(spark: SparkSession, table: str, like: DataFrame) -> DataFrame:
    """The table of ``write_ctr_table``, with the columns of ``like`` and ``hour``; it may have no rows."""
    return spark.read.schema(like.withColumn("hour", F.lit(0).cast("long")).schema).parquet(table)


def upsert_ctr(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Puts ``rows`` in the place of those with equal uid and minute in the table of ``write_ctr_table``.

    Only the hours that ``rows`` touch are written again. They are materialized
    first, because the table they come from is the one being written. Doing it
    twice changes nothing.
    """
    current = read_ctr_table(spark, table, rows)
    fresh = rows.withColumn("hour", tumble_start("window_start", 3600)).select(*current.columns)
    touched = current.join(fresh.select("hour").distinct(), "hour", "left_semi")
    unchanged = touched.join(fresh, ["uid", "window_start"], "left_anti").select(*current.columns)
    merged = saved(unchanged.unionByName(fresh), "upsert_ctr")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(table)
