"""The fraud rules on click (or display) events.

Each rule returns a frame of *verdicts* that the caller splits into a fraud and a
clean side, so rules do no I/O. Defaults are the thresholds the rules were tuned
to: a blocklist of addresses, at least 3 clicks of one user in a 5-second
window, and more than 3 addresses of one user in a minute.

Windows are epoch-aligned tumbling windows. On a batch frame they are keyed by
``window_start`` (epoch seconds); on a streaming frame by an event-time
``window`` struct, so the same function runs under a watermark and each window
is emitted once, after it closes. The windowed rules collapse a window to its
first event: the row with the smallest ``order`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adquality.functions.columns import first_by, tumble_start

ORDER = ("timestamp", "seq")
BURST_WINDOW_SECONDS = 5
BURST_MIN_CLICKS = 3
IP_WINDOW_SECONDS = 60
MAX_IPS = 3


# ---------------------------------------------------------------- blocked addresses

def blocked_addresses(blocklist: DataFrame) -> DataFrame:
    """Distinct, non-null addresses of the blocklist.

    The blocklist is tiny next to the traffic; Catalyst sizes it from the file
    statistics and broadcasts it, so the traffic side is never shuffled for it.
    When the list outgrows the broadcast threshold the join falls back to a
    shuffled join on its own.
    """
    return blocklist.select("ip").where(F.col("ip").isNotNull()).distinct()


def blocked_ip_fraud(events: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Events whose ``ip`` is on the blocklist, compared as exact text."""
    return events.join(blocked_addresses(blocklist), "ip", "left_semi").select(*events.columns)


def blocked_ip_clean(events: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Events whose ``ip`` is not on the blocklist; a null ip is never blocked."""
    return events.join(blocked_addresses(blocklist), "ip", "left_anti").select(*events.columns)


def flag_blocked(events: DataFrame, blocklist: DataFrame, name: str = "blocked_ip") -> DataFrame:
    """Adds a boolean ``name``: is the event's ip on the blocklist (never null)."""
    listed = blocked_addresses(blocklist).withColumn(name, F.lit(True))
    joined = events.join(listed, "ip", "left")
    return joined.select(*events.columns, F.coalesce(F.col(name), F.lit(False)).alias(name))


# ---------------------------------------------------------------- windows

def window_key(df: DataFrame, seconds: int, time_col: str = "event_time") -> Column:
    """Grouping key of the tumbling window of ``seconds``.

    Batch frames get ``window_start`` in epoch seconds; streaming frames get an
    event-time ``window`` over ``time_col`` (a timestamp, or the window struct of an
    earlier windowed result, which chains windows under one watermark).
    """
    if df.isStreaming:
        return F.window(F.col(time_col), f"{seconds} seconds").alias("window")
    return tumble_start("timestamp", seconds).alias("window_start")


def _key_names(df: DataFrame) -> list[str]:
    return ["window"] if df.isStreaming else ["window_start"]


def _with_window_start(df: DataFrame) -> DataFrame:
    if "window" in df.columns and "window_start" not in df.columns:
        return df.withColumn("window_start", F.unix_seconds(F.col("window.start")))
    return df


def _carry(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    drop = set(exclude) | {"window", "window_start"}
    return [c for c in df.columns if c not in drop]


# ---------------------------------------------------------------- click bursts

def burst_counts(clicks: DataFrame, window_seconds: int = BURST_WINDOW_SECONDS,
                 order: Sequence[str] = ORDER, time_col: str = "event_time") -> DataFrame:
    """Clicks per user and window, with the window's first click.

    Rows with a null uid are ignored. Output: ``uid``, the window key,
    ``n_clicks`` and the first click's other columns.
    """
    events = clicks.where(F.col("uid").isNotNull())
    carry = _carry(events, ["uid", *order])
    grouped = events.groupBy("uid", window_key(events, window_seconds, time_col)).agg(
        F.count(F.lit(1)).alias("n_clicks"), first_by(order, carry).alias("_first")
    )
    keys = _key_names(events)
    out = grouped.select("uid", *keys, "n_clicks", *[F.col(f"_first.{c}").alias(c) for c in [*order, *carry]])
    return _with_window_start(out)


def burst_fraud(counts: DataFrame, min_clicks: int = BURST_MIN_CLICKS) -> DataFrame:
    """Windows of ``burst_counts`` holding at least ``min_clicks`` clicks."""
    return counts.where(F.col("n_clicks") >= min_clicks)


def burst_clean(counts: DataFrame, min_clicks: int = BURST_MIN_CLICKS) -> DataFrame:
    """The first click of each window of ``burst_counts`` with fewer than ``min_clicks``."""
    return counts.where(F.col("n_clicks") < min_clicks)


# ---------------------------------------------------------------- many addresses per user

def user_ip_dedup(events: DataFrame, window_seconds: int = IP_WINDOW_SECONDS,
                  order: Sequence[str] = ORDER, time_col: str = "event_time") -> DataFrame:
    """First event per user, ip and window; a null ip is a group of its own."""
    events = events.where(F.col("uid").isNotNull())
    carry = _carry(events, ["uid", "ip", *order, "n_clicks"])
    grouped = events.groupBy("uid", "ip", window_key(events, window_seconds, time_col)).agg(
        F.count(F.lit(1)).alias("n_events"), first_by(order, carry).alias("_first")
    )
    keys = _key_names(events)
    out = grouped.select("uid", "ip", *keys, "n_events", *[F.col(f"_first.{c}").alias(c) for c in [*order, *carry]])
    return _with_window_start(out)


def user_ip_counts(events: DataFrame, window_seconds: int = IP_WINDOW_SECONDS,
                   order: Sequence[str] = ORDER, time_col: str = "event_time") -> DataFrame:
    """Distinct ip values (null counted as one) and the first event per user and window.

    In batch the distinct count is two aggregations, first per (user, window, ip)
    and then per (user, window), each with map-side partial aggregation, so a
    user with very many addresses never has to fit in one task's memory. A
    streaming query keeps a set of the window's addresses in state instead.
    """
    events = events.where(F.col("uid").isNotNull())
    carry = _carry(events, ["uid", *order, "n_clicks"])
    fields = [*order, *carry]
    if events.isStreaming:
        grouped = events.groupBy("uid", window_key(events, window_seconds, time_col)).agg(
            F.size(F.collect_set(F.struct("ip"))).cast("bigint").alias("n_ips"),
            first_by(order, carry).alias("_first"),
        )
        out = grouped.select("uid", "window", "n_ips", *[F.col(f"_first.{c}").alias(c) for c in fields])
        return _with_window_start(out)
    minute = tumble_start("timestamp", window_seconds).alias("window_start")
    per_ip = events.groupBy("uid", minute, "ip").agg(first_by(order, carry).alias("_first"))
    grouped = per_ip.groupBy("uid", "window_start").agg(
        F.count(F.lit(1)).alias("n_ips"), F.min("_first").alias("_first")
    )
    return grouped.select("uid", "window_start", "n_ips", *[F.col(f"_first.{c}").alias(c) for c in fields])


def many_ips_fraud(counts: DataFrame, max_ips: int = MAX_IPS) -> DataFrame:
    """User-windows of ``user_ip_counts`` with more than ``max_ips`` addresses."""
    return counts.where(F.col("n_ips") > max_ips)


def many_ips_clean(counts: DataFrame, max_ips: int = MAX_IPS) -> DataFrame:
    """User-windows of ``user_ip_counts`` with at most ``max_ips`` addresses."""
    return counts.where(F.col("n_ips") <= max_ips)


# ---------------------------------------------------------------- independent flags

def burst_groups(clicks: DataFrame, window_seconds: int = BURST_WINDOW_SECONDS,
                 min_clicks: int = BURST_MIN_CLICKS) -> DataFrame:
    """(uid, window_start) of the windows holding at least ``min_clicks`` click rows."""
    events = clicks.where(F.col("uid").isNotNull())
    counts = events.groupBy("uid", tumble_start("timestamp", window_seconds).alias("window_start")).count()
    return counts.where(F.col("count") >= min_clicks).select("uid", "window_start")


def many_ip_groups(clicks: DataFrame, window_seconds: int = IP_WINDOW_SECONDS,
                   max_ips: int = MAX_IPS) -> DataFrame:
    """(uid, window_start) of the minutes whose clicks carry more than ``max_ips`` ip values."""
    events = clicks.where(F.col("uid").isNotNull())
    minute = tumble_start("timestamp", window_seconds).alias("window_start")
    distinct = events.select("uid", minute, "ip").distinct()
    counts = distinct.groupBy("uid", "window_start").count()
    return counts.where(F.col("count") > max_ips).select("uid", "window_start")


def flag_groups(events: DataFrame, groups: DataFrame, window_seconds: int, name: str) -> DataFrame:
    """Adds boolean ``name``: does the event's (uid, window) appear in ``groups``."""
    keyed = events.withColumn("_ws", tumble_start("timestamp", window_seconds))
    marks = groups.select("uid", F.col("window_start").alias("_ws"), F.lit(True).alias(name))
    joined = keyed.join(marks, ["uid", "_ws"], "left")
    return joined.select(*events.columns, F.coalesce(F.col(name), F.lit(False)).alias(name))


def drop_groups(events: DataFrame, groups: DataFrame, window_seconds: int) -> DataFrame:
    """Events whose (uid, window) is not in ``groups``; rows with null uid are dropped."""
    keyed = events.where(F.col("uid").isNotNull()).withColumn("_ws", tumble_start("timestamp", window_seconds))
    marks = groups.select("uid", F.col("window_start").alias("_ws"))
    return keyed.join(marks, ["uid", "_ws"], "left_anti").select(*events.columns)


# ---------------------------------------------------------------- sliding bursts

def burst_sliding(clicks: DataFrame, window_seconds: int = BURST_WINDOW_SECONDS,
                  min_clicks: int = BURST_MIN_CLICKS, bucket_seconds: int = 3600) -> DataFrame:
    """Clicks inside some ``window_seconds`` window, starting at any whole second,
    that holds at least ``min_clicks`` clicks of the same user; each click once.

    Clicks are first counted per (uid, second). A window starting at an empty
    second holds no more than the window starting at the next occupied one, so
    only windows starting at occupied seconds matter: ``W(s)`` sums the counts of
    seconds ``[s, s + w)`` and a second ``t`` is flagged when some ``W(s)`` with
    ``s`` in ``(t - w, t]`` reaches the limit. Both are range-framed window
    functions. To bound each window partition by time rather than by a user's
    volume, seconds are grouped in buckets of ``bucket_seconds`` with a halo of
    ``w - 1`` seconds on each side, and each bucket keeps only its own seconds.
    """
    reach = window_seconds - 1
    events = clicks.where(F.col("uid").isNotNull())
    per_second = events.groupBy("uid", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    ts = F.col("timestamp")
    buckets = F.array_distinct(F.array(
        F.floor((ts - reach) / bucket_seconds), F.floor(ts / bucket_seconds), F.floor((ts + reach) / bucket_seconds)
    ))
    spread = per_second.withColumn("bucket", F.explode(buckets))
    from pyspark.sql import Window

    ahead = Window.partitionBy("uid", "bucket").orderBy("timestamp").rangeBetween(0, reach)
    behind = Window.partitionBy("uid", "bucket").orderBy("timestamp").rangeBetween(-reach, 0)
    sums = spread.withColumn("w_sum", F.sum("n").over(ahead))
    peaks = sums.withColumn("peak", F.max("w_sum").over(behind))
    flagged = peaks.where(
        (F.floor(ts / bucket_seconds) == F.col("bucket")) & (F.col("peak") >= min_clicks)
    ).select("uid", "timestamp")
    return events.join(flagged, ["uid", "timestamp"], "left_semi").select(*clicks.columns)
