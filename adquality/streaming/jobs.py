"""Live jobs, run over finished tables by replaying them as streams.

Each job declares its streaming queries over streaming DataFrames, so the same
definitions run against Kafka or landing folders in production. ``run_*``
functions take the tables folder, replay the tables through the queries (one
query per output, each with its own checkpoint), close the last windows and
return the main output read back as a batch frame.

Event time is ``timestamp`` seconds. The watermark delay defaults to 15 minutes,
longer than the latest arrivals seen in the captures, so replaying a table
drops nothing as late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adquality import schema
from adquality.operators import attribution, ctr, rules
from adquality.plans import cleaning
from adquality.schema import CAPTURE_SCHEMA, EVENT_COLUMNS, TOPIC_RECORD_SCHEMA
from adquality.sources import captures, topics
from adquality.streaming import batches, live, results, stateful
from adquality.streaming.replay import SENTINEL_SECONDS, SENTINEL_UID, Replay, event_sentinel
from adquality.streaming.sources import ahead_of_clock, with_event_time

DELAY = live.DELAY
BURST_COLUMNS = ["uid", "window_start", "n_clicks", *[c for c in EVENT_COLUMNS if c != "uid"]]
IP_COLUMNS = ["uid", "window_start", "n_ips", *[c for c in EVENT_COLUMNS if c != "uid"]]
CTR_COLUMNS = ["uid", "window_start", "clicks", "displays", "ctr"]


def _sound_clocks(replay: Replay, name: str, path: str, table: T.StructType,
                  sentinel: Callable[[], DataFrame]) -> DataFrame:
    """The stream of events at ``path``, without those from the future, which get an output of their own."""
    ahead = ahead_of_clock()
    replay.output(f"{name}_ahead_of_clock", replay.source(name, path, table).where(ahead))
    return replay.source(name, path, table, sentinel, only=~ahead)


def _capture(replay: Replay, tables: str, name: str, event_type: str, delay: str) -> DataFrame:
    path = captures.table_path(tables, name)
    sentinel = event_sentinel(replay.spark, CAPTURE_SCHEMA, event_type)
    return with_event_time(_sound_clocks(replay, name, path, CAPTURE_SCHEMA, sentinel), delay)


def _blocklist(spark: SparkSession, tables: str) -> DataFrame:
    return captures.read_blocklist(spark, tables, schema.BLOCKLIST)


# ---------------------------------------------------------------- click rules

def stream_blocked_ip(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks not on the blocklist pass; listed ones go to a fraud output. Stateless."""
    replay = Replay(spark, "stream_blocked_ip")
    clicks = replay.source("clicks", captures.table_path(tables, schema.CLICKS), CAPTURE_SCHEMA)
    blocklist = _blocklist(spark, tables)
    replay.output("clean", rules.blocked_ip_clean(clicks, blocklist))
    replay.output("fraud", rules.blocked_ip_fraud(clicks, blocklist))
    replay.replay()
    return replay.read("clean").select(*EVENT_COLUMNS)


def stream_burst_fraud(spark: SparkSession, tables: str, delay: str = DELAY) -> DataFrame:
    """Per user and 5-second event-time window, one click when three or more arrive."""
    replay = Replay(spark, "stream_burst_fraud")
    clicks = _capture(replay, tables, schema.CLICKS, "click", delay)
    counts = rules.burst_counts(rules.blocked_ip_clean(clicks, _blocklist(spark, tables)))
    replay.output("fraud", rules.burst_fraud(counts).select(*BURST_COLUMNS))
    replay.output("clean", rules.burst_clean(counts).select(*EVENT_COLUMNS, "window_start", "n_clicks"))
    replay.replay()
    return replay.read("fraud").select(*BURST_COLUMNS)


def stream_many_ips_fraud(spark: SparkSession, tables: str, delay: str = DELAY) -> DataFrame:
    """The many-IP rule as a minute window over the burst rule's 5-second results."""
    replay = Replay(spark, "stream_many_ips_fraud")
    clicks = _capture(replay, tables, schema.CLICKS, "click", delay)
    chain = cleaning.clean_click_chain(clicks, _blocklist(spark, tables))
    replay.output("fraud", chain.many_ips.select(*IP_COLUMNS))
    replay.output("clean", chain.clean.select(*IP_COLUMNS))
    replay.replay()
    return replay.read("fraud").select(*IP_COLUMNS)


def stream_ip_overflow(spark: SparkSession, tables: str, delay: str = DELAY) -> DataFrame:
    """The stateful rule: clicks from addresses beyond a user's tenth in the current period."""
    replay = Replay(spark, "stream_ip_overflow", settings=stateful.STATE_STORE)
    clicks = _capture(replay, tables, schema.CLICKS, "click", delay)
    replay.output("flagged", stateful.stream_ip_overflow(clicks))
    replay.replay()
    return replay.read("flagged").select(*EVENT_COLUMNS, "period_start")


# ---------------------------------------------------------------- CTR

def stream_ctr(spark: SparkSession, tables: str, delay: str = DELAY) -> DataFrame:
    """Raw CTR per user-minute from the click and display streams."""
    replay = Replay(spark, "stream_ctr")
    clicks = _capture(replay, tables, schema.CLICKS, "click", delay)
    displays = _capture(replay, tables, schema.DISPLAYS, "display", delay)
    replay.output("ctr", ctr.ctr_by_key(clicks, displays).select(*CTR_COLUMNS))
    replay.replay()
    return replay.read("ctr").select(*CTR_COLUMNS)


def _click_job(replay: Replay, clicks: DataFrame, displays: DataFrame, blocklist: DataFrame,
               order=rules.ORDER) -> None:
    """The main job's outputs: the fraud log of each rule and CTR raw and cleaned.

    Two queries: one writes every rule's fraud events, partitioned by
    ``detector`` so each rule has its own folder; the other writes both CTR
    stages partitioned by ``stage``. Each keeps one count of the burst windows.
    """
    frauds = live.listed_clicks(clicks, blocklist).unionByName(live.crowded_windows(clicks, blocklist, order))
    replay.output("frauds", frauds, partition_by=["detector"])
    chain = cleaning.clean_click_chain(clicks, blocklist, order=order)
    stages = ctr.ctr_stages({"raw": clicks, "cleaned": chain.clean}, displays, stage_time_cols={"cleaned": "window"})
    replay.output("ctr", stages.select("stage", *CTR_COLUMNS), partition_by=["stage"])


def _both_stages(replay: Replay) -> DataFrame:
    return replay.read("ctr").select("stage", *CTR_COLUMNS)


def stream_ctr_cleaned(spark: SparkSession, tables: str, delay: str = DELAY) -> DataFrame:
    """The main job on the captures: chained click rules, fraud logs, raw and cleaned CTR."""
    replay = Replay(spark, "stream_ctr_cleaned")
    clicks = _capture(replay, tables, schema.CLICKS, "click", delay)
    displays = _capture(replay, tables, schema.DISPLAYS, "display", delay)
    _click_job(replay, clicks, displays, _blocklist(spark, tables))
    replay.replay()
    return _both_stages(replay)


# ---------------------------------------------------------------- clicks and displays

def stream_early_click(spark: SparkSession, tables: str, delay: str = DELAY) -> DataFrame:
    """Window join of clicks and displays on user and impression; early clicks are fraud.

    One join serves both outputs, and keeps the events that wait for a match on disk.
    """
    replay = Replay(spark, "stream_early_click", settings=stateful.STATE_STORE)
    clicks = _capture(replay, tables, schema.CLICKS, "click", delay)
    displays = _capture(replay, tables, schema.DISPLAYS, "display", delay)
    window = F.window("event_time", f"{attribution.PAIR_WINDOW_SECONDS} seconds")
    c = clicks.where(F.col("uid").isNotNull() & F.col("impressionId").isNotNull()).withColumn("window", window)
    d = displays.where(F.col("uid").isNotNull() & F.col("impressionId").isNotNull()).select(
        "uid", "impressionId", window.alias("window"),
        F.col("seq").alias("display_seq"), F.col("timestamp").alias("display_timestamp"),
    )
    pairs = c.join(d, ["uid", "impressionId", "window"]).select(*EVENT_COLUMNS, "display_seq", "display_timestamp")

    def write(batch: DataFrame, number: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)
        for name, side in zip(("fraud", "clean"), attribution.early_click_split(batch)):
            batches.put(side, replay.path("out", name), number)
        batch.unpersist()

    replay.each_batch("pairs", pairs, write)
    replay.replay()
    return replay.read("fraud", schema=pairs.schema).select(*pairs.columns)


UNBACKED_HORIZON_SECONDS = 600


def stream_unbacked_clicks(spark: SparkSession, tables: str, delay: str = DELAY,
                           horizon: int = UNBACKED_HORIZON_SECONDS) -> DataFrame:
    """Clicks with no display of their impression in the ``horizon`` seconds before them.

    A time-bounded left outer stream-stream join: a click with no match is
    emitted once the watermark passes its time plus the horizon.
    """
    replay = Replay(spark, "stream_unbacked_clicks", settings=stateful.STATE_STORE)
    clicks = _capture(replay, tables, schema.CLICKS, "click", delay)
    displays = _capture(replay, tables, schema.DISPLAYS, "display", delay)
    d = displays.where(F.col("uid").isNotNull() & F.col("impressionId").isNotNull()).select(
        F.col("uid").alias("d_uid"), F.col("impressionId").alias("d_imp"), F.col("event_time").alias("d_time")
    )
    cond = (
        (F.col("uid") == F.col("d_uid")) & (F.col("impressionId") == F.col("d_imp"))
        & (F.col("d_time") >= F.col("event_time") - F.expr(f"INTERVAL {horizon} SECONDS"))
        & (F.col("d_time") <= F.col("event_time"))
    )
    joined = clicks.join(d, cond, "left_outer")
    replay.output("unbacked", joined.where(F.col("d_uid").isNull()).select(*EVENT_COLUMNS))
    replay.replay()
    return replay.read("unbacked").select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- topic ingest and archive

def _records(replay: Replay, tables: str) -> DataFrame:
    return replay.source("records", captures.table_path(tables, schema.TOPIC_RECORDS), TOPIC_RECORD_SCHEMA)


def _ingest(replay: Replay, records: DataFrame) -> None:
    replay.each_batch("events", records, live.event_tables(replay.spark, replay.path("out"), replay.path("ledger", "events")))


def ingest_topic_events(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded clicks and displays, each record once, in separate tables; failures go to a quarantine table."""
    replay = Replay(spark, "ingest_topic_events", max_files_per_trigger)
    _ingest(replay, _records(replay, tables))
    replay.replay()
    clicks, displays = (replay.read(table).select(*topics.DECODED_COLUMNS) for table in live.EVENT_TABLES.values())
    return clicks.unionByName(displays)


def compact_event_store(spark: SparkSession, tables: str, chunks: int = 8, merge_every: int = 3) -> DataFrame:
    """Small-file care of the event tables: ingest in many batches, merged every few, with an account of all offsets.

    The records are first laid out for ``chunks`` batches, each in as many files as the cluster reads at once.
    """
    files = spark.sparkContext.defaultParallelism
    replay = Replay(spark, "compact_event_store", max_files_per_trigger=files)
    staged, out, ledger = replay.path("staged"), replay.path("out"), replay.path("ledger")
    topics.read_topic_records(spark, tables, schema.TOPIC_RECORDS).repartition(chunks * files).write.parquet(staged)
    ingest, made = live.event_tables(spark, out, ledger), set()

    def update(batch: DataFrame, number: int) -> None:
        ingest(batch, number)
        made.update(f"{path}/batch={number}" for path in (ledger, *(f"{out}/{name}" for name in live.EVENT_SCHEMAS)))
        if number % merge_every == merge_every - 1:
            batches.remove_replaced(spark, live.merge_event_tables(spark, out, ledger), made)

    replay.each_batch("events", replay.source("records", staged, TOPIC_RECORD_SCHEMA), update)
    replay.replay()
    batches.remove_replaced(spark, live.merge_event_tables(spark, out, ledger), made)
    return offset_account(*(live.read_event_table(spark, out, name) for name in live.EVENT_SCHEMAS))


def offset_account(clicks: DataFrame, displays: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per topic and partition, the span of offsets, what is known of them, and how many are missing."""
    parts = [table.select(*schema.RECORD_ID, F.lit(good).alias("good")) for table, good in ((clicks, True), (displays, True), (quarantine, False))]
    held = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count_if("good").alias("events"), F.count_if(~F.col("good")).alias("quarantined"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("events") - F.col("quarantined")
    return held.withColumn("missing", missing)


# Broker times keep their microseconds in the archive.
ARCHIVE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("line", T.StringType()),
    T.StructField("topic", T.StringType()),
])


def archive_capture(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both topics archived as JSON lines in one folder per topic, each record once."""
    replay = Replay(spark, "archive_capture", max_files_per_trigger)

    def write(records: DataFrame, number: int) -> None:
        lines = records.select(
            "topic", "partition", "offset", F.col("timestamp").alias("broker_time"), F.col("value").cast("string").alias("line")
        )
        # A repeated batch replaces its own part of each topic's folder only.
        out = lines.withColumn("batch", F.lit(number)).write.mode("overwrite").partitionBy("topic", "batch")
        out = out.option("partitionOverwriteMode", "dynamic").option("timestampFormat", ARCHIVE_TIME_FORMAT)
        out.json(replay.path("out", "archive"))

    once = live.once_per_record(replay.path("ledger", "archive"), write)
    replay.each_batch("archive", _records(replay, tables), once)
    replay.replay()
    archived = replay.read("archive", fmt="json", schema=ARCHIVE_SCHEMA, timestampFormat=ARCHIVE_TIME_FORMAT)
    return archived.select("topic", "partition", "offset", "broker_time", "line")


DECODED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("role", T.StringType()),
    T.StructField("eventType", T.StringType()), T.StructField("uid", T.StringType()),
    T.StructField("timestamp", T.LongType()), T.StructField("ip", T.StringType()),
    T.StructField("impressionId", T.StringType()), T.StructField("event_time", T.TimestampType()),
])


def _decoded_sentinel(spark: SparkSession, role: str) -> Callable[[], DataFrame]:
    def make() -> DataFrame:
        row = ("sentinel", -1, -1, role, role, SENTINEL_UID, SENTINEL_SECONDS, "sentinel", "sentinel", None)
        return spark.createDataFrame([row], DECODED_SCHEMA).withColumn("event_time", F.timestamp_seconds("timestamp"))
    return make


def stream_fraud_detection(spark: SparkSession, tables: str, delay: str = DELAY) -> DataFrame:
    """The main live job on the topics: ingest, then chained rules, fraud logs and CTR.

    Ingest decodes each record once into a table of clicks and one of displays.
    The detection queries stream both, with the role taken from the topic and
    ties ordered by (timestamp, partition, offset).
    """
    ingest = Replay(spark, "stream_fraud_detection_ingest")
    _ingest(ingest, _records(ingest, tables))
    ingest.replay()
    replay = Replay(spark, "stream_fraud_detection")
    clicks, displays = (
        _sound_clocks(replay, table, ingest.path("out", table), DECODED_SCHEMA, _decoded_sentinel(spark, role))
        .drop("role")
        .withWatermark("event_time", delay)
        for role, table in live.EVENT_TABLES.items()
    )
    _click_job(replay, clicks, displays, _blocklist(spark, tables), order=live.TOPIC_ORDER)
    replay.replay()
    return _both_stages(replay)


def live_fraud_logs(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fraud log lines of each detector, written while ingest runs beside detection on the same topics."""
    replay = Replay(spark, "live_fraud_logs", max_files_per_trigger)
    records, blocklist, logs = _records(replay, tables), _blocklist(spark, tables), replay.path("out", "detection")
    _ingest(replay, records)
    replay.each_batch("logs", records, live.once_per_record(replay.path("ledger", "logs"), live.fraud_logs(spark, blocklist, logs)))
    replay.replay()
    return live.read_fraud_logs(spark, logs)


# ---------------------------------------------------------------- results that take late events in

def _each_record_once(replay: Replay, tables: str, name: str, update: live.BatchWriter) -> None:
    replay.each_batch(name, _records(replay, tables), live.once_per_record(replay.path("ledger", name), update))
    replay.replay()


def live_two_stream_detection(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean clicks with the clean display of their minute, and logs of what each rule finds on both topics."""
    replay = Replay(spark, "live_two_stream_detection", max_files_per_trigger)
    found = results.SlotResult(spark, replay.path("out"), results.two_stream_logs(_blocklist(spark, tables)))
    _each_record_once(replay, tables, "two_streams", found.update)
    clean = results.with_record_id(results.with_record_id(found.read().where(F.col("log") == "clean")), "display_seq", "display_")
    start = (F.col("timestamp") - F.col("timestamp") % rules.IP_WINDOW_SECONDS).alias("window_start")
    return clean.select("uid", start, "impressionId", "partition", "offset", "timestamp", "ip",
                        "display_partition", "display_offset", "display_timestamp")


def live_billing(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One charge per impression, for the first clean click that answers a display of the ten minutes before.

    Charges go to a ledger as they are found, each impression once.
    """
    replay = Replay(spark, "live_billing", max_files_per_trigger)
    backed = results.SlotResult(spark, replay.path("out"), results.backed_clicks(_blocklist(spark, tables)), reach=1)

    def update(records: DataFrame, number: int) -> None:
        backed.update(records, number)
        batches.log_once(results.first_per_impression(backed.read()), ["uid", "impressionId"], replay.path("out", "ledger"), number)

    _each_record_once(replay, tables, "billing", update)
    charged = results.with_record_id(results.first_per_impression(backed.read()))
    return charged.select("uid", "impressionId", "partition", "offset", "timestamp", "ip", "display_timestamp")


def live_fraud_incidents(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None,
                         quiet_seconds: int = 900) -> DataFrame:
    """Runs of minutes in which a user's clicks break a rule.

    An incident is reported once, when ``quiet_seconds`` have passed since its end by the broker's clock.
    """
    replay = Replay(spark, "live_fraud_incidents", max_files_per_trigger)
    minutes = results.SlotResult(
        spark, replay.path("out"), results.flagged_minutes(_blocklist(spark, tables)), reach=1, trust_clients=False
    )

    def update(records: DataFrame, number: int) -> None:
        minutes.update(records, number)
        now = records.agg(F.unix_seconds(F.max("timestamp"))).first()[0] or 0
        ended = results.incidents(minutes.read()).where(F.col("end_time") < now - quiet_seconds)
        batches.log_once(ended, ["uid", "start_time"], replay.path("out", "reports"), number)

    _each_record_once(replay, tables, "incidents", update)
    return results.incidents(minutes.read())


def live_blocklist(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clicks from addresses that were blocked when they came, under a blocklist that grows meanwhile."""
    replay = Replay(spark, "live_blocklist", max_files_per_trigger)
    blocklist = replay.path("ip_blocklist")
    _blocklist(spark, tables).write.parquet(blocklist)
    rule = results.LiveBlocklist(spark, replay.path("out"), blocklist)
    _each_record_once(replay, tables, "blocklist", rule.update)
    blocked = results.with_record_id(rule.blocked_clicks())
    return blocked.select("partition", "offset", "uid", "timestamp", "ip", "impressionId", "blocked_since")


def live_ingest_health(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per topic and minute of arrival, how many records came in time, late, ahead of the clock, broken or again."""
    replay = Replay(spark, "live_ingest_health", max_files_per_trigger)
    out = replay.path("out")
    once = live.once_per_record(
        replay.path("ledger"), lambda new, number: batches.put(results.arrivals_of(new), f"{out}/arrivals", number)
    )

    def update(batch: DataFrame, number: int) -> None:
        batches.put(results.rows_of(batch), f"{out}/rows", number)
        once(batch, number)

    replay.each_batch("health", _records(replay, tables), update)
    replay.replay()
    return results.ingest_health(spark, out)


# ---------------------------------------------------------------- late data

def stream_late_drop(spark: SparkSession, tables: str, delay: str = "0 seconds", chunks: int = 48) -> DataFrame:
    """Drops events whose minute has closed, with each capture arriving in seq order.

    Each capture is staged as ``chunks`` files of consecutive seq ranges,
    streamed one file per micro-batch, and counted per event-time minute under a
    watermark of ``delay``. Returns per role: input rows, rows the watermark
    dropped, emitted minutes, and rows counted in them.
    """
    replay = Replay(spark, "stream_late_drop", max_files_per_trigger=1)
    stats, out = [], []
    for role, name in (("click", schema.CLICKS), ("display", schema.DISPLAYS)):
        staged = replay.path("staged", name)
        table = captures.read_capture(spark, tables, name)
        lo, hi = table.agg(F.min("seq"), F.max("seq")).first()
        if lo is None:
            out.append((role, 0, 0, 0, 0, 0))
            continue
        step = (hi - lo) // chunks + 1
        for i in range(chunks):
            part = table.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
            part.coalesce(1).write.mode("errorifexists").parquet(f"{staged}/chunk={i:05d}")
        stream = replay.spark.readStream.schema(CAPTURE_SCHEMA).option("maxFilesPerTrigger", "1") \
            .option("recursiveFileLookup", "true").parquet(staged)
        events = with_event_time(stream, delay)
        counts = events.groupBy(F.window("event_time", "60 seconds")).agg(F.count(F.lit(1)).alias("rows"))
        stats.append((role, name, table.count()))
        replay.output(name, counts.select(F.unix_seconds("window.start").alias("window_start"), "rows"))
    progress = replay.run()
    for role, name, _ in stats:
        sentinel = event_sentinel(spark, CAPTURE_SCHEMA, role)()
        sentinel.write.mode("errorifexists").parquet(replay.path("staged", name, "chunk=end"))
    progress += replay.run()
    for role, name, rows in stats:
        batches = sum(p["name"] == replay.query_name(name) for p in progress)
        windows = spark.read.parquet(replay.path("out", name)).where(F.col("window_start") < SENTINEL_SECONDS)
        emitted, counted = windows.agg(F.count(F.lit(1)), F.coalesce(F.sum("rows"), F.lit(0))).first()
        # Every window has closed, so a row that none has counted came too late. Spark's own
        # metric counts the groups that partial aggregation makes of such rows.
        out.append((role, batches, rows, rows - counted, emitted, counted))
    return spark.createDataFrame(
        out, "role string, batches long, input_rows long, dropped_rows long, emitted_windows long, counted_rows long"
    )
