"""Profiles of captured traffic, used to choose the rules' thresholds.

Each profile is a distributed aggregation with map-side partial counts, so an
address or user holding a large share of the traffic is reduced on every
executor before the shuffle. Counts of rows and of distinct values are both
given, since a row count is what the thresholds are set on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adquality.functions.columns import ratio
from adquality.operators.ranks import exact_quantiles, value_counts
from adquality.schema import EVENT_COLUMNS
from adquality.session import saved

HEAVY_CLICKS = 50
IP_ROW_LIMIT = 3
BUCKET_SECONDS = 2
BUCKET_MIN_CLICKS = 3
LAN_USERS = 254


def ips_per_user(clicks: DataFrame) -> DataFrame:
    """Per uid: rows carrying an ip, and distinct ip texts."""
    return clicks.where(F.col("uid").isNotNull()).groupBy("uid").agg(
        F.count("ip").alias("n_ip_rows"), F.count_distinct("ip").alias("n_distinct_ips")
    )


def users_over_ip_limit(profile: DataFrame, limit: int = IP_ROW_LIMIT) -> DataFrame:
    return profile.where(F.col("n_ip_rows") > limit)


def bucket_bursts(clicks: DataFrame, bucket_seconds: int = BUCKET_SECONDS,
                  min_clicks: int = BUCKET_MIN_CLICKS) -> DataFrame:
    """(uid, bucket) groups of ``floor(timestamp / bucket_seconds)`` holding at least ``min_clicks`` rows."""
    bucket = F.floor(F.col("timestamp") / bucket_seconds).cast("bigint").alias("bucket")
    counts = clicks.where(F.col("uid").isNotNull()).groupBy("uid", bucket).agg(F.count(F.lit(1)).alias("n_clicks"))
    return counts.where(F.col("n_clicks") >= min_clicks).select(
        "uid", "bucket", (F.col("bucket") * bucket_seconds).alias("bucket_start"), "n_clicks"
    )


def clicks_per_ip(clicks: DataFrame) -> DataFrame:
    return clicks.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.count(F.lit(1)).alias("n_clicks"), F.count_distinct("uid").alias("n_distinct_uids")
    )


def heavy_ips(profile: DataFrame, limit: int = HEAVY_CLICKS) -> DataFrame:
    return profile.where(F.col("n_clicks") > limit)


def clicks_per_user(clicks: DataFrame) -> DataFrame:
    return clicks.where(F.col("uid").isNotNull()).groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_clicks"), F.count_distinct("impressionId").alias("n_distinct_impressions")
    )


def heavy_users(profile: DataFrame, limit: int = HEAVY_CLICKS) -> DataFrame:
    return profile.where(F.col("n_clicks") > limit)


def without_users(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Clicks whose uid is not in ``users``; null uids match nothing and stay."""
    return clicks.join(users.select("uid"), "uid", "left_anti").select(*clicks.columns)


def distributions(profiles: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per named profile and its column: count, mean, sample standard deviation, min, interpolated quartiles and max.

    All profiles are reduced to one stored table of distinct values and their
    numbers of rows, from which every figure is taken. An empty profile has a
    count of 0 and nulls.
    """
    counts = [value_counts(frame, column).withColumn("series", F.lit(name)) for name, (frame, column) in profiles.items()]
    counts = saved(reduce(DataFrame.unionByName, counts), "value-counts")
    size, total = F.sum("weight"), F.sum(F.col("value") * F.col("weight"))
    moments = counts.groupBy("series").agg(
        (total / size).alias("mean"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    squares = F.sum(F.col("weight") * F.pow(F.col("value") - F.col("mean"), F.lit(2)))
    spread = counts.join(moments.select("series", "mean"), "series").groupBy("series").agg(
        F.when(size > 1, F.sqrt(squares / (size - 1))).alias("stddev")
    )
    quartiles = exact_quantiles(counts, "series", [0.25, 0.5, 0.75])
    names = counts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, profiles))).alias("series"))
    found = names.join(moments, "series", "left").join(spread, "series", "left").join(quartiles, "series", "left")
    return found.select(
        "series", F.coalesce("n", F.lit(0)).alias("n"), "mean", "stddev", "min",
        *(F.col("quantiles")[at].alias(name) for at, name in enumerate(("p25", "p50", "p75"))), "max",
    )


def count_distributions(clicks: DataFrame) -> DataFrame:
    return distributions({
        "ips_per_user": (ips_per_user(clicks), "n_ip_rows"),
        "clicks_per_ip": (clicks_per_ip(clicks), "n_clicks"),
        "clicks_per_user": (clicks_per_user(clicks), "n_clicks"),
    })


def capture_span(clicks: DataFrame, displays: DataFrame) -> DataFrame:
    """Per capture: earliest and latest timestamp and the span between them, in seconds."""
    def span(df: DataFrame, role: str) -> DataFrame:
        return df.agg(F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp")).select(
            F.lit(role).alias("role"), "min_timestamp", "max_timestamp",
            (F.col("max_timestamp") - F.col("min_timestamp")).alias("span_seconds"),
        )

    return span(clicks, "click").unionByName(span(displays, "display"))


def global_ctr(clicks: DataFrame, displays: DataFrame) -> DataFrame:
    """All click rows over all display rows: a ratio of totals."""
    c = clicks.agg(F.count(F.lit(1)).alias("clicks"))
    d = displays.agg(F.count(F.lit(1)).alias("displays"))
    spark: SparkSession = clicks.sparkSession
    counts = spark.range(1).select(c.scalar().alias("clicks"), d.scalar().alias("displays"))
    return counts.select("clicks", "displays", ratio("clicks", "displays").alias("ctr"))


def users_per_ip(clicks: DataFrame, displays: DataFrame, lan_users: int = LAN_USERS) -> DataFrame:
    """Per ip: distinct users over both tables, click and display rows, and a LAN-size flag."""
    tagged = clicks.select("ip", "uid", F.lit(True).alias("_click")).unionByName(
        displays.select("ip", "uid", F.lit(False).alias("_click"))
    ).where(F.col("ip").isNotNull())
    agg = tagged.groupBy("ip").agg(
        F.count_distinct("uid").alias("n_users"),
        F.count_if("_click").alias("n_clicks"),
        F.count_if(~F.col("_click")).alias("n_displays"),
    )
    return agg.withColumn("over_lan_limit", F.col("n_users") > lan_users)


def blocklist_hits_by_source(clicks: DataFrame, displays: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per blocklist source: listed addresses, how many were seen, and the clicks and displays they sent.

    Traffic is reduced to counts per address before it meets the (small) list,
    so only one row per address is joined.
    """
    tagged = clicks.select("ip", F.lit(True).alias("_click")).unionByName(
        displays.select("ip", F.lit(False).alias("_click"))
    ).where(F.col("ip").isNotNull())
    per_ip = tagged.groupBy("ip").agg(
        F.count_if("_click").alias("clicks"), F.count_if(~F.col("_click")).alias("displays")
    )
    listed = blocklist.where(F.col("ip").isNotNull()).select("source", "ip").distinct()
    joined = listed.join(per_ip, "ip", "left")
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_addresses"),
        F.count("clicks").alias("n_seen"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("displays"), F.lit(0)).cast("bigint").alias("displays"),
    )


BURST_SWEEP_WINDOWS = [2, 5, 10]
BURST_SWEEP_LIMITS = list(range(2, 11))
IP_SWEEP_LIMITS = list(range(1, 11))


def _grid(spark: SparkSession, columns: dict[str, list[int]]) -> DataFrame:
    """The cross product of small parameter lists, as a frame of bigint columns."""
    df = spark.range(1).select()
    for name, values in columns.items():
        df = df.withColumn(name, F.explode(F.array(*[F.lit(v).cast("bigint") for v in values])))
    return df


def burst_threshold_sweep(clicks: DataFrame, windows=BURST_SWEEP_WINDOWS, limits=BURST_SWEEP_LIMITS) -> DataFrame:
    """Groups, users and clicks the burst rule would flag for each window size and click limit.

    Clicks are counted per (window size, uid, window) in one aggregation; each
    group then stands for every limit it reaches, so the sweep costs one pass.
    """
    spark = clicks.sparkSession
    ts = F.col("timestamp")
    events = clicks.where(F.col("uid").isNotNull()).select("uid", "timestamp")
    sized = events.withColumn("window_seconds", F.explode(F.array(*[F.lit(w).cast("bigint") for w in windows])))
    groups = sized.groupBy("window_seconds", "uid", (ts - ts % F.col("window_seconds")).alias("w")).agg(
        F.count(F.lit(1)).alias("n")
    )
    lo, hi = min(limits), max(limits)
    reach = groups.where(F.col("n") >= lo).withColumn(
        "min_clicks", F.explode(F.sequence(F.lit(lo).cast("bigint"), F.least(F.col("n"), F.lit(hi).cast("bigint"))))
    ).where(F.col("min_clicks").isin(limits))
    agg = reach.groupBy("window_seconds", "min_clicks").agg(
        F.count(F.lit(1)).alias("n_groups"), F.count_distinct("uid").alias("n_users"), F.sum("n").alias("n_clicks")
    )
    grid = _grid(spark, {"window_seconds": list(windows), "min_clicks": list(limits)})
    out = grid.join(agg, ["window_seconds", "min_clicks"], "left")
    return out.select("window_seconds", "min_clicks",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_groups", "n_users", "n_clicks")])


def ip_threshold_sweep(clicks: DataFrame, limits=IP_SWEEP_LIMITS) -> DataFrame:
    """User-minutes, users and clicks the many-IP rule would flag for each limit."""
    spark = clicks.sparkSession
    events = clicks.where(F.col("uid").isNotNull())
    ts = F.col("timestamp")
    minute = (ts - ts % 60).alias("window_start")
    per_ip = events.groupBy("uid", minute, "ip").agg(F.count(F.lit(1)).alias("n"))
    minutes = per_ip.groupBy("uid", "window_start").agg(
        F.count(F.lit(1)).alias("n_ips"), F.sum("n").alias("n_clicks")
    )
    lo, hi = min(limits), max(limits)
    reach = minutes.where(F.col("n_ips") > lo).withColumn(
        "max_ips", F.explode(F.sequence(F.lit(lo).cast("bigint"), F.least(F.col("n_ips") - 1, F.lit(hi).cast("bigint"))))
    ).where(F.col("max_ips").isin(limits))
    agg = reach.groupBy("max_ips").agg(
        F.count(F.lit(1)).alias("n_user_minutes"), F.count_distinct("uid").alias("n_users"),
        F.sum("n_clicks").alias("n_clicks"),
    )
    grid = _grid(spark, {"max_ips": list(limits)})
    out = grid.join(agg, "max_ips", "left")
    return out.select("max_ips", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in ("n_user_minutes", "n_users", "n_clicks")])


def first_events(events: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in arrival (seq) order: a top-k, not a full sort."""
    return events.orderBy("seq").limit(n).select(*EVENT_COLUMNS)
