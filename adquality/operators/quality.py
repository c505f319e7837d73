"""Data quality of the captures: repeated copies, malformed fields and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adquality.functions.columns import is_ipv4, tumble_start
from adquality.schema import EVENT_COLUMNS

PAYLOAD = [c for c in EVENT_COLUMNS if c != "seq"]
UID_LENGTHS = (36, 38)
SEQ_BLOCK = 1 << 20


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per distinct event (all fields but seq, null equal to null), the smallest seq.

    Replayed copies share a seq; resent copies repeat the content under a later
    seq. A grouped minimum removes both with map-side partial aggregation.
    """
    kept = events.groupBy(*PAYLOAD).agg(F.min("seq").alias("seq"))
    return kept.select(*EVENT_COLUMNS)


def arrival_watermark(events: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Adds ``watermark``: the largest timestamp among rows with a smaller seq.

    A running maximum over the whole arrival order would run in one task. Rows
    are instead cut into blocks of ``block`` consecutive seq values: the maximum
    of all earlier blocks comes from a running maximum over one row per block,
    and the rest from a running maximum inside the row's own block, which is
    framed by seq value so copies sharing a seq share a watermark.
    """
    blocked = events.withColumn("_block", F.floor(F.col("seq") / block))
    per_block = blocked.groupBy("_block").agg(F.max("timestamp").alias("_block_max"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select("_block", F.max("_block_max").over(earlier).alias("_before"))
    inside = Window.partitionBy("_block").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn("_inside", F.max("timestamp").over(inside))
    joined = within.join(before, "_block")
    return joined.withColumn("watermark", F.greatest("_before", "_inside")).drop("_block", "_before", "_inside")


def _with_window_end(events: DataFrame, window_seconds: int, block: int) -> DataFrame:
    return arrival_watermark(events, block).withColumn(
        "window_end", tumble_start("timestamp", window_seconds) + window_seconds
    )


def late_events(events: DataFrame, window_seconds: int = 60, block: int = SEQ_BLOCK) -> DataFrame:
    """Rows whose window had closed before they arrived, under a per-record watermark.

    ``window_end`` is the end of the row's ``window_seconds`` window; a row is late
    when the watermark at its arrival has reached it.
    """
    marked = _with_window_end(events, window_seconds, block)
    return marked.where(F.col("watermark") >= F.col("window_end")).select(*EVENT_COLUMNS, "watermark", "window_end")


def events_in_time(events: DataFrame, window_seconds: int = 60, block: int = SEQ_BLOCK) -> DataFrame:
    """The rows that ``late_events`` leaves."""
    marked = _with_window_end(events, window_seconds, block)
    late = F.coalesce(F.col("watermark") >= F.col("window_end"), F.lit(False))
    return marked.where(~late).select(*EVENT_COLUMNS)


QUALITY_METRICS = [
    "rows", "distinct_seq", "replayed_rows", "repeated_events", "null_uid", "null_ip",
    "null_impression", "bad_event_type", "non_ipv4", "odd_uid", "late_rows",
]


def capture_quality(events: DataFrame, role: str) -> DataFrame:
    """Validation counts of one capture, one row per metric."""
    profile = events.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("uid").isNull()).alias("null_uid"),
        F.count_if(F.col("ip").isNull()).alias("null_ip"),
        F.count_if(F.col("impressionId").isNull()).alias("null_impression"),
        F.count_if(F.col("eventType").isNull() | (F.col("eventType") != role)).alias("bad_event_type"),
        F.count_if(F.col("ip").isNotNull() & ~is_ipv4("ip")).alias("non_ipv4"),
        F.count_if(F.col("uid").isNotNull() & ~F.length("uid").isin(*UID_LENGTHS)).alias("odd_uid"),
    )
    distinct_seq = events.select("seq").distinct().agg(F.count(F.lit(1))).scalar()
    events_kept = dedupe_events(events).agg(F.count(F.lit(1))).scalar()
    late = late_events(events).agg(F.count(F.lit(1))).scalar()
    row = profile.select(
        "*",
        distinct_seq.alias("distinct_seq"),
        (F.col("rows") - distinct_seq).alias("replayed_rows"),
        (F.col("rows") - events_kept).alias("repeated_events"),
        late.alias("late_rows"),
    )
    pairs = ", ".join(f"'{m}', cast(`{m}` as bigint)" for m in QUALITY_METRICS)
    return row.selectExpr(f"'{role}' as role", f"stack({len(QUALITY_METRICS)}, {pairs}) as (metric, value)")
