"""Live results that no late event and no wrong client clock can spoil.

A watermark has to guess how late events may be, and drops what comes later. The
results here keep all events instead, and are worked out again where new events
belong. Event time is cut into slots. A batch stores its events, and derives the
slots that they touch once more from all events stored there. Of several versions
of a slot, the last one counts. So the result doesn't depend on the order of
events or on how they are split into batches, and only slots with news cost work.

Every batch writes folders of its own, named by its number. A batch that is
repeated after a failure replaces them, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adquality.functions.columns import first_by, tumble_start
from adquality.operators import attribution, rules
from adquality.plans import cleaning, sinks
from adquality.schema import BLOCKLIST_SCHEMA, EVENT_COLUMNS
from adquality.sources import topics
from adquality.streaming.batches import fields, put, stored_table

SLOT_SECONDS = 3600
#: A click's number is its partition, shifted by so many bits, plus its offset; it orders clicks of one second.
OFFSET_BITS = 40
EVENTS = ("role string, seq long, eventType string, uid string, timestamp long, ip string, impressionId string, "
          "broker_time timestamp, slot long")


def events_of(records: DataFrame) -> DataFrame:
    """The records that decode, as numbered events with the time at which the broker got them."""
    decoded = topics.decode_records(records.withColumnRenamed("timestamp", "broker_time"), keep=["broker_time"])
    seq = F.shiftleft(F.col("partition").cast("long"), OFFSET_BITS) + F.col("offset")
    return decoded.where(F.col("reason").isNull()).select("role", seq.alias("seq"), *EVENT_COLUMNS[1:], "broker_time")


def with_record_id(events: DataFrame, seq: str = "seq", prefix: str = "") -> DataFrame:
    """Turns the number of an event back into partition and offset."""
    return events.withColumns({
        f"{prefix}partition": F.shiftright(seq, OFFSET_BITS).cast("int"),
        f"{prefix}offset": F.col(seq).bitwiseAND(F.lit((1 << OFFSET_BITS) - 1)),
    })


@dataclass
class SlotResult:
    """What ``derive`` makes of all events so far, brought up to date by each batch.

    ``derive`` takes events (``EVENTS``) and returns rows with a ``timestamp``,
    which puts them into a slot. A row may depend on events up to ``reach`` slots
    away. With ``trust_clients`` off, a client clock ahead of the broker's counts
    as the broker's.
    """

    spark: SparkSession
    folder: str
    derive: Callable[[DataFrame], DataFrame]
    reach: int = 0
    trust_clients: bool = True
    schema: str = field(init=False)

    def __post_init__(self) -> None:
        self.schema = f"{fields(self.derive(self.spark.createDataFrame([], EVENTS)))}, slot long"

    def _table(self, name: str, schema: str) -> DataFrame:
        return stored_table(self.spark, f"{self.folder}/{name}", schema)

    def _around(self, slots: DataFrame) -> DataFrame:
        return slots.select(F.explode(F.sequence(F.col("slot") - self.reach, F.col("slot") + self.reach)).alias("slot")).distinct()

    def update(self, records: DataFrame, number: int) -> None:
        """Takes in new records, each of which must come once."""
        events = events_of(records)
        if not self.trust_clients:
            events = events.withColumn("timestamp", F.least("timestamp", F.unix_seconds("broker_time")))
        slot = F.floor(F.col("timestamp") / SLOT_SECONDS).alias("slot")
        put(events.select("*", slot), f"{self.folder}/events", number)
        stored = self._table("events", EVENTS).where(F.col("batch") <= number)
        new = stored.where(F.col("batch") == number)
        put(self._around(new), f"{self.folder}/slots", number)
        touched = self._table("slots", "slot long").where(F.col("batch") == number).select("slot")
        least, most = touched.agg(F.min("slot"), F.max("slot")).first()
        if least is None:
            return
        near = stored.where(F.col("slot").between(least - self.reach, most + self.reach))
        near = near.join(self._around(touched), "slot", "left_semi").drop("batch")
        put(self.derive(near).select("*", slot).join(touched, "slot", "left_semi"), f"{self.folder}/results", number)

    def results(self) -> DataFrame:
        """All versions of all slots."""
        return self._table("results", self.schema)

    def read(self) -> DataFrame:
        return newest(self.results(), self.folder)


def newest(rows: DataFrame, folder: str) -> DataFrame:
    """Of the ``rows`` by slot and batch that belong to the result in ``folder``, those of each slot's last version."""
    slots = stored_table(rows.sparkSession, f"{folder}/slots", "slot long")
    latest = slots.groupBy("slot").agg(F.max("batch").alias("batch"))
    return rows.join(latest, ["slot", "batch"], "left_semi").drop("slot", "batch")


def sides(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clicks and displays in the form of captures."""
    return tuple(events.where(F.col("role") == role).select(*EVENT_COLUMNS) for role in ("click", "display"))


def logged(found: dict[str, DataFrame]) -> DataFrame:
    """The events of each log under its name, with their display where they have one."""
    missing, parts = F.lit(None).cast("long"), []
    for name, rows in found.items():
        behind = [rows[column] if column in rows.columns else missing.alias(column) for column in ("display_seq", "display_timestamp")]
        parts.append(rows.select(F.lit(name).alias("log"), *EVENT_COLUMNS, *behind))
    return reduce(DataFrame.unionByName, parts)


def click_logs(blocklist: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """The clicks that each of the chained rules finds, under its detector's name."""

    def derive(events: DataFrame) -> DataFrame:
        chain = cleaning.clean_click_chain(sides(events)[0], blocklist)
        return logged({"blocked_ip": chain.blocked, "too_many_clicks": chain.bursts, "too_many_ips": chain.many_ips})

    return derive


# ---------------------------------------------------------------- the two-stream design

def two_stream_logs(blocklist: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Clean clicks with their display under ``log`` = ``clean``, and the events that each rule finds under its name."""

    def derive(events: DataFrame) -> DataFrame:
        clicks, displays = sides(events)
        chain = cleaning.clean_click_chain(clicks, blocklist)
        user_minutes = rules.user_ip_counts(displays)
        shown = rules.many_ips_clean(user_minutes).select(
            "uid", "impressionId", "window_start", F.col("seq").alias("display_seq"), F.col("timestamp").alias("display_timestamp")
        )
        pairs = chain.clean.join(shown, ["uid", "impressionId", "window_start"])
        early = F.col("timestamp") < F.col("display_timestamp") - attribution.TOLERANCE_SECONDS
        return logged({
            "clean": pairs.where(~early), "early_click": pairs.where(early),
            "blocked_ip": chain.blocked, "too_many_clicks": chain.bursts, "too_many_ips": chain.many_ips,
            "blocked_ip_displays": rules.blocked_ip_fraud(displays, blocklist),
            "too_many_ips_displays": rules.many_ips_fraud(user_minutes),
        })

    return derive


# ---------------------------------------------------------------- billing

BACKING_SECONDS = 600


def backed_clicks(blocklist: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """The first clean click per user and impression and slot that answers a display of the last ten minutes.

    Clicks and displays of an impression are walked through in time, not paired.
    """

    def derive(events: DataFrame) -> DataFrame:
        clicks, displays = sides(events)
        clean = cleaning.clean_clicks_lossless(clicks, blocklist)
        both = clean.select("*", F.lit(True).alias("is_click")).unionByName(displays.select("*", F.lit(False).alias("is_click")))
        so_far = Window.partitionBy("uid", "impressionId").orderBy("timestamp", "is_click").rowsBetween(Window.unboundedPreceding, 0)
        shown = F.last(F.when(~F.col("is_click"), F.col("timestamp")), ignorenulls=True).over(so_far)
        backed = both.withColumn("display_timestamp", shown).where(
            F.col("is_click") & (F.col("display_timestamp") >= F.col("timestamp") - BACKING_SECONDS)
        )
        return first_per_impression(backed.withColumn("slot", F.floor(F.col("timestamp") / SLOT_SECONDS)), "slot")

    return derive


def first_per_impression(clicks: DataFrame, *also: str) -> DataFrame:
    carried = ["ip", "display_timestamp"]
    first = clicks.groupBy("uid", "impressionId", *also).agg(first_by(["timestamp", "seq"], carried).alias("first"))
    return first.select("uid", "impressionId", "first.*")


# ---------------------------------------------------------------- incidents

def flagged_minutes(blocklist: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Per user and minute, the clicks that a rule flags, how many each one does, and the first and last of them."""

    def derive(events: DataFrame) -> DataFrame:
        clicks, _ = sides(events)
        flagged = rules.flag_blocked(clicks, blocklist, "blocked_ip")
        flagged = rules.flag_groups(flagged, rules.many_ip_groups(clicks), rules.IP_WINDOW_SECONDS, "many_ips")
        # A burst is a matter of seconds: all clicks of a second are in it or none.
        bursts = rules.burst_sliding(clicks).select("uid", "timestamp", F.lit(True).alias("burst")).distinct()
        flagged = flagged.join(bursts, ["uid", "timestamp"], "left").withColumn("burst", F.coalesce("burst", F.lit(False)))
        return flagged.where("blocked_ip or burst or many_ips").groupBy("uid", tumble_start("timestamp", 60).alias("minute")).agg(
            F.min("timestamp").alias("timestamp"), F.max("timestamp").alias("end_time"), F.count("*").alias("clicks"),
            *[F.count_if(name).alias(name) for name in ("blocked_ip", "burst", "many_ips")],
        )

    return derive


def incidents(minutes: DataFrame) -> DataFrame:
    """Unbroken runs of a user's flagged minutes."""
    order = Window.partitionBy("uid").orderBy("minute")
    run = F.col("minute") - 60 * F.row_number().over(order)
    return minutes.withColumn("run", run).groupBy("uid", "run").agg(
        F.min("timestamp").alias("start_time"), F.max("end_time").alias("end_time"),
        *[F.sum(name).alias(name) for name in ("clicks", "blocked_ip", "burst", "many_ips")],
    ).drop("run")


# ---------------------------------------------------------------- a blocklist that changes

HEAVY_CLICKS = 50
CLICK_TIMES = "ip string, broker_time timestamp"
CLICKS = "seq long, eventType string, uid string, timestamp long, ip string, impressionId string, broker_time timestamp"


@dataclass
class LiveBlocklist:
    """Blocks clicks from the moment their address is listed, or has sent more than ``HEAVY_CLICKS`` clicks.

    ``blocklist`` is the path of a table that others may add to at any time; it is
    read again for each batch, and heavy addresses are added to it.
    """

    spark: SparkSession
    folder: str
    blocklist: str

    def blocked_since(self, upto: int | None = None) -> DataFrame:
        """Each blocked address and the moment from which it is, by the broker's clock."""
        times = stored_table(self.spark, f"{self.folder}/times", CLICK_TIMES)
        if upto is not None:
            times = times.where(F.col("batch") <= upto)
        heavy = earliest_times(times).where(F.col("place") == HEAVY_CLICKS + 1).select("ip", "broker_time")
        listed = self.spark.read.schema(BLOCKLIST_SCHEMA).parquet(self.blocklist).select("ip", F.col("listed_at").alias("broker_time"))
        both = heavy.unionByName(listed).where(F.col("ip").isNotNull())
        return both.groupBy("ip").agg(F.min("broker_time").alias("blocked_since"))

    def update(self, records: DataFrame, number: int) -> None:
        """Sorts the clicks of a batch into ``clean`` and ``blocked`` by what is known now."""
        put(events_of(records).where(F.col("role") == "click").drop("role"), f"{self.folder}/clicks", number)
        clicks = stored_table(self.spark, f"{self.folder}/clicks", CLICKS).where(F.col("batch") == number).drop("batch")
        put(earliest_times(clicks).select("ip", "broker_time"), f"{self.folder}/times", number)
        since = self.blocked_since(number)
        sinks.upsert_blocklist(self.spark, self.blocklist, since.withColumnRenamed("blocked_since", "listed_at"))
        judged = clicks.join(since, "ip", "left")
        blocked = F.coalesce(F.col("broker_time") >= F.col("blocked_since"), F.lit(False))
        put(judged.where(~blocked).select(*clicks.columns), f"{self.folder}/clean", number)
        put(judged.where(blocked), f"{self.folder}/blocked", number)

    def blocked_clicks(self) -> DataFrame:
        """All blocked clicks, also those that passed because records came out of order."""
        clicks = stored_table(self.spark, f"{self.folder}/clicks", CLICKS).drop("batch")
        return clicks.join(self.blocked_since(), "ip").where(F.col("broker_time") >= F.col("blocked_since"))


def earliest_times(clicks: DataFrame) -> DataFrame:
    """The first clicks of each address that decide when it gets heavy, numbered by ``place``.

    Spark keeps only so many rows of an address in every task before it shuffles them.
    """
    order = Window.partitionBy("ip").orderBy("broker_time")
    ranked = clicks.select("ip", "broker_time").withColumn("place", F.row_number().over(order))
    return ranked.where(F.col("place") <= HEAVY_CLICKS + 1)


# ---------------------------------------------------------------- arrivals

ARRIVAL_COUNTS = ["records", "quarantined", "on_time", "late", "ahead"]


def arrivals_of(records: DataFrame) -> DataFrame:
    """Per topic and minute of arrival, how records compare with the broker's clock."""
    decoded = topics.decode_records(records.withColumn("arrival", F.unix_seconds("timestamp")), keep=["arrival"])
    good, delay = F.col("reason").isNull(), F.col("arrival") - F.col("timestamp")
    ahead, late = delay < 0, tumble_start("timestamp", 60) + 60 <= F.col("arrival")
    return decoded.groupBy("topic", tumble_start("arrival", 60).alias("window_start")).agg(
        F.count("*").alias("records"), F.count_if(~good).alias("quarantined"), F.count_if(good & ~ahead & ~late).alias("on_time"),
        F.count_if(good & late).alias("late"), F.count_if(good & ahead).alias("ahead"), F.max(F.when(good, delay)).alias("max_delay"),
    )


def rows_of(batch: DataFrame) -> DataFrame:
    """Rows per topic and minute of arrival, copies included."""
    minute = tumble_start(F.unix_seconds("timestamp"), 60).alias("window_start")
    return batch.groupBy("topic", minute).agg(F.count("*").alias("rows"))


def ingest_health(spark: SparkSession, folder: str) -> DataFrame:
    """The account of all arrivals so far; each batch has added its counts."""
    first = stored_table(spark, f"{folder}/arrivals", "topic string, window_start long, "
                         + ", ".join(f"{name} long" for name in [*ARRIVAL_COUNTS, "max_delay"]))
    rows = stored_table(spark, f"{folder}/rows", "topic string, window_start long, rows long")
    total = first.unionByName(rows, allowMissingColumns=True).groupBy("topic", "window_start").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in [*ARRIVAL_COUNTS, "rows"]], F.max("max_delay").alias("max_delay")
    )
    copies = (F.col("rows") - F.col("records")).alias("copies")
    return total.select("topic", "window_start", "records", copies, "on_time", "late", "ahead", "quarantined", "max_delay")
