"""The live job on topic records: event tables and fraud logs, for as long as records come.

``start`` takes records from any streaming source and runs ingest and detection
side by side, neither waiting for the other. Ingest writes each record once into
tables of clicks, displays and failed records. Detection judges the clicks and
logs each detector's fraud events as text lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adquality.functions.columns import event_line
from adquality.operators import rules
from adquality.schema import RECORD_ID
from adquality.session import make_folder
from adquality.sources import topics
from adquality.streaming import results
from adquality.streaming.batches import ROWS_PER_FILE, merge_batches, put, stored_table

DELAY = "15 minutes"
TOPIC_ORDER = ("timestamp", "partition", "offset")
EVENT_TABLES = {"click": "clicks", "display": "displays"}
LEDGER = "topic string, partition int, offset long"
EVENTS = f"{LEDGER}, role string, eventType string, uid string, timestamp long, ip string, impressionId string, event_time timestamp"
EVENT_SCHEMAS = {"clicks": EVENTS, "displays": EVENTS, "quarantine": f"{LEDGER}, value string, reason string"}

BatchWriter = Callable[[DataFrame, int], None]


def once_per_record(ledger: str, write: BatchWriter) -> BatchWriter:
    """Gives ``write`` each record of a stream once by (topic, partition, offset), however late it comes.

    The table at ``ledger`` keeps the ids of earlier batches. A batch is compared
    with the part of it in its own range of offsets. ``write`` must replace what
    an earlier attempt at the same batch number left, as the ledger does; then a
    restart neither loses nor repeats records.
    """

    def each(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        try:
            least, most = batch.agg(F.min("offset"), F.max("offset")).first()
            # In any other session the decoded records aren't found in the cache, and are decoded for each table.
            seen = stored_table(batch.sparkSession, ledger, LEDGER)
            seen = seen.where((F.col("batch") < number) & F.col("offset").between(least, most))
            new = batch.dropDuplicates(RECORD_ID).join(seen, RECORD_ID, "left_anti")
            write(new, number)
            put(new.select(*RECORD_ID), ledger, number)
        finally:
            batch.unpersist()

    return each


def merge_event_tables(spark: SparkSession, folder: str, ledger: str, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Merges the small files of the event tables and their ledger; returns the folders that are no longer needed.

    Ingest may go on meanwhile. Readers should use ``read_event_table``.
    """
    tables = {f"{folder}/{name}": schema for name, schema in EVENT_SCHEMAS.items()} | {ledger: LEDGER}

    def merge(table: tuple[str, str]) -> list[str]:
        return merge_batches(spark, *table, RECORD_ID, rows_per_file)

    # A table is written by as many tasks as it gets files; side by side, the tables keep more of the cluster busy.
    with ThreadPoolExecutor(len(tables)) as pool:
        return [old for replaced in pool.map(merge, tables.items()) for old in replaced]


def read_event_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``clicks``, ``displays`` or ``quarantine``, each record once, merged or not."""
    return stored_table(spark, f"{folder}/{name}", EVENT_SCHEMAS[name]).drop("batch")


def event_tables(spark: SparkSession, folder: str, ledger: str) -> BatchWriter:
    """Writes clicks, displays and failed records to a table each under ``folder``."""
    # The tables exist from the start, so that readers needn't wait for a first record.
    for table in EVENT_TABLES.values():
        make_folder(spark, f"{folder}/{table}")

    def write(records: DataFrame, number: int) -> None:
        decoded = topics.decode_records(records).persist()
        try:
            for role, table in EVENT_TABLES.items():
                events = topics.decoded_events(decoded.where(F.col("role") == role))
                events.write.mode("overwrite").parquet(f"{folder}/{table}/batch={number}")
            topics.quarantined(decoded).write.mode("overwrite").parquet(f"{folder}/quarantine/batch={number}")
        finally:
            decoded.unpersist()

    return once_per_record(ledger, write)


def _logged_columns(clicks: DataFrame) -> list[str]:
    return [name for name in clicks.columns if name != "event_time"]


def listed_clicks(clicks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Clicks from listed addresses, with their ``detector``."""
    return rules.blocked_ip_fraud(clicks, blocklist).select(F.lit("blocked_ip").alias("detector"), *_logged_columns(clicks))


def crowded_windows(clicks: DataFrame, blocklist: DataFrame, order: Sequence[str] = rules.ORDER) -> DataFrame:
    """Fraud events of the burst and the address rule, with the ``detector`` that found them.

    ``clicks`` is a stream with a watermarked ``event_time``. Clicks are counted in
    burst windows once. A user-minute holds at most twelve of those, so the minute
    that counts addresses also carries the bursts, and both rules report when it closes.
    """
    columns = _logged_columns(clicks)
    counts = rules.burst_counts(rules.blocked_ip_clean(clicks, blocklist), order=order)
    event = F.struct(*order, *[name for name in columns if name not in (*order, "uid")])
    burst = F.col("n_clicks") >= rules.BURST_MIN_CLICKS
    minutes = counts.groupBy("uid", F.window("window", f"{rules.IP_WINDOW_SECONDS} seconds")).agg(
        F.collect_list(F.when(burst, event)).alias("bursts"),
        F.size(F.collect_set(F.when(~burst, F.struct("ip")))).alias("n_ips"),
        F.min(F.when(~burst, event)).alias("first"),
    )

    def found_by(detector: str, one: Column) -> Column:
        return F.struct(F.lit(detector).alias("detector"), one.alias("event"))

    bursts = F.transform("bursts", lambda one: found_by("too_many_clicks", one))
    many_ips = F.when(F.col("n_ips") > rules.MAX_IPS, found_by("too_many_ips", F.col("first")))
    flagged = minutes.select("uid", F.explode(F.array_compact(F.concat(bursts, F.array(many_ips)))).alias("found"))
    return flagged.select("uid", "found.detector", "found.event.*").select("detector", *columns)


def fraud_logs(spark: SparkSession, blocklist: DataFrame, folder: str) -> BatchWriter:
    """Logs the fraud events of each detector as text lines under ``folder``, for records that come once each.

    A batch logs anew the hours of event time that its clicks belong to, so late
    clicks are judged with the others of their windows, and the last log of an hour counts.
    """
    found = results.SlotResult(spark, folder, results.click_logs(blocklist))

    def write(records: DataFrame, number: int) -> None:
        found.update(records, number)
        lines = found.results().where(F.col("batch") == number).select("slot", F.col("log").alias("detector"), event_line().alias("line"))
        lines.write.mode("overwrite").partitionBy("slot", "detector").text(f"{folder}/logs/batch={number}")

    return write


def read_fraud_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that the detectors have logged under ``folder`` so far."""
    lines = spark.read.text(f"{folder}/logs")
    if "detector" not in lines.columns:  # No line has been logged yet.
        return spark.createDataFrame([], "detector string, line string")
    return results.newest(lines, folder).select("detector", F.col("value").alias("line"))


def start(records: DataFrame, blocklist: DataFrame, folder: str, **trigger) -> list[StreamingQuery]:
    """Starts ingest and detection on a stream of topic records, and returns the running queries.

    Tables, logs and checkpoints go to ``folder``; a second start with the same
    folder goes on where the first one stopped. ``trigger`` is passed on to Spark,
    such as ``processingTime="10 seconds"``.
    """
    spark = records.sparkSession
    writers = {
        "ingest": event_tables(spark, folder, f"{folder}/ledger"),
        "detection": once_per_record(f"{folder}/detection_ledger", fraud_logs(spark, blocklist, f"{folder}/detection")),
    }
    queries = []
    for name, write in writers.items():
        writer = records.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoints/{name}")
        queries.append((writer.trigger(**trigger) if trigger else writer).start())
    return queries
