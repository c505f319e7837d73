"""The stateful many-address rule: a user's addresses beyond the first ten of a period.

Per user, a period starts at the user's first click ``t0`` and covers
``[t0, t0 + 60)``; the first click at or after its end starts the next period at
its own time, so periods are neither tumbling windows nor sessions. Within a
period, addresses are stored in order of first appearance until ten are
stored (null counts as one address); a click is flagged when its address is not
stored and ten are. Addresses that overflow are never stored, so every click
from them is flagged.

Equivalently, a click is flagged when its address ranks above ten among the
period's addresses ordered by first appearance. The batch job computes it that
way with joins and aggregations; only the chain of period starts, which depends
on the previous period, is found per user in Python, over the user's distinct
seconds rather than their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adquality.schema import EVENT_COLUMNS

MAX_IPS = 10
PERIOD_SECONDS = 60


def _period_mapper(period: int):
    """Per-partition function over (uid, timestamp) rows sorted by uid and time.

    The walk carries only the current user and period start from one Arrow
    batch to the next, so memory stays at one batch however many rows a user
    has. Self-contained so Python workers need only numpy and pandas.
    """

    def run(batches):
        import numpy as np
        import pandas as pd

        current_uid, current_start = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            uid = pdf["uid"].to_numpy()
            ts = pdf["timestamp"].to_numpy(dtype=np.int64)
            out = np.empty(len(ts), dtype=np.int64)
            bounds = np.flatnonzero(uid[1:] != uid[:-1]) + 1
            for lo, hi in zip(np.concatenate([[0], bounds]), np.concatenate([bounds, [len(ts)]])):
                seconds = ts[lo:hi]
                i = 0
                if uid[lo] == current_uid:
                    i = int(np.searchsorted(seconds, current_start + period, side="left"))
                    out[lo:lo + i] = current_start
                else:
                    current_uid = uid[lo]
                while i < len(seconds):
                    current_start = int(seconds[i])
                    j = int(np.searchsorted(seconds, current_start + period, side="left"))
                    out[lo + i:lo + j] = current_start
                    i = j
            yield pd.DataFrame({"uid": uid, "timestamp": ts, "period_start": out})

    return run


def assign_periods(clicks: DataFrame, period: int = PERIOD_SECONDS) -> DataFrame:
    """Adds ``period_start`` to every click with a non-null uid.

    The distinct (uid, second) pairs are aggregated first, with partial
    aggregation, so a user contributes at most one row per second of the span
    however many clicks they send. Those pairs are hash-partitioned by uid and
    sorted, and one pandas pass per partition walks each user's period chain;
    the result is joined back on (uid, timestamp).
    """
    events = clicks.where(F.col("uid").isNotNull())
    seconds = events.select("uid", "timestamp").distinct()
    ordered = seconds.repartition("uid").sortWithinPartitions("uid", "timestamp")
    mapping = ordered.mapInPandas(_period_mapper(period), "uid string, timestamp long, period_start long")
    return events.join(mapping, ["uid", "timestamp"])


def crowded_users(clicks: DataFrame, max_ips: int = MAX_IPS) -> DataFrame:
    """Users with more than ``max_ips`` addresses in all; only they can overflow within a period."""
    addresses = clicks.where(F.col("uid").isNotNull()).select("uid", "ip").distinct()
    return addresses.groupBy("uid").count().where(F.col("count") > max_ips).select("uid")


def ip_overflow(clicks: DataFrame, max_ips: int = MAX_IPS, period: int = PERIOD_SECONDS) -> DataFrame:
    """Clicks from an address beyond the first ``max_ips`` of the user's current period.

    Both windows work on one user's clicks within one period, which share a
    partition, so the periods are found and shuffled once.
    """
    suspects = clicks.join(crowded_users(clicks, max_ips), "uid", "left_semi")
    periods = assign_periods(suspects, period).repartition("uid", "period_start")
    address = Window.partitionBy("uid", "period_start", "ip")
    first_seen = periods.withColumn("_first", F.min(F.struct("timestamp", "seq")).over(address))
    rank = F.dense_rank().over(Window.partitionBy("uid", "period_start").orderBy("_first", "ip"))
    return first_seen.withColumn("_rank", rank).where(F.col("_rank") > max_ips).select(*EVENT_COLUMNS, "period_start")
