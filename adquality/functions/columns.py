"""Column building blocks: epoch-aligned windows, first-event picks, ratios, log lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tumble_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding epoch second ``ts``.

    Written as ``ts - ts % seconds``, the window start used throughout; windows are
    end-exclusive, so seconds 3, 4 and 5 fall in two 5-second windows.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts - ts % F.lit(seconds)


def first_by(order: Sequence[str], carry: Sequence[str]) -> Column:
    """Aggregate picking the row with the smallest ``order`` values, carrying ``carry``.

    The minimum of a struct compares its fields left to right, so a struct that
    starts with the ordering columns yields the whole first row in one pass, with
    partial aggregation on the map side. Ties on ``order`` are broken by the
    carried columns, which keeps the pick deterministic.
    """
    return F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry]))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0 or null."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def event_line(event_type: str = "eventType", uid: str = "uid", ts: str = "timestamp",
               ip: str = "ip", impression: str = "impressionId") -> Column:
    """``Event(type,uid,timestamp,ip,impressionId)``, the fraud log line; null fields print as null."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in (event_type, uid, ts, ip, impression)]
    return F.concat(F.lit("Event("), F.concat_ws(",", *parts), F.lit(")"))


def is_ipv4(ip: Column | str) -> Column:
    """True for four dot-separated decimal numbers 0 to 255, without signs or spaces."""
    ip = F.col(ip) if isinstance(ip, str) else ip
    shape = ip.rlike("^[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+\\z")
    in_range = F.forall(F.split(ip, "\\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))
    return shape & in_range


# Seconds whose microseconds still fit a timestamp.
LAST_TIMESTAMP_SECOND = 9_223_372_036_854


def event_time(seconds: Column | str) -> Column:
    """The timestamp of epoch seconds; null for seconds that no timestamp can hold."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_seconds(F.when(F.abs(seconds) <= LAST_TIMESTAMP_SECOND, seconds))
