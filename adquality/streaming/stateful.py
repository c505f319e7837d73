"""The stateful many-address rule as a streaming operator.

Clicks wait until the watermark passes their time. Then no earlier click can
still arrive, and they are judged in (timestamp, seq) order. The result
therefore equals the batch rule however the stream is cut into micro-batches,
as long as the watermark delay covers the lateness of the input.

Users are dealt into groups, since every access to state takes a call from Python
to Spark, and most users click a few times only. A group keeps its waiting clicks in parts
by minute. A micro-batch adds parts and leaves earlier ones as they are. A timer
for the earliest waiting click reads the parts that are due only, minute by minute.
State also holds the current period of each user with its addresses, until the
watermark has passed the end of the period.

Queries need the state store named by ``STATE_STORE``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from adquality.operators.stateful import MAX_IPS, PERIOD_SECONDS
from adquality.schema import EVENT_COLUMNS

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One limit for all stores of an executor, not one for each.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
OUTPUT_SCHEMA = "seq long, eventType string, uid string, timestamp long, ip string, impressionId string, period_start long"
COLUMNS = ["seq", "eventType", "uid", "timestamp", "ip", "impressionId"]
PART_SECONDS = 60
USER_GROUPS = 1024


class AddressOverflow(StatefulProcessor):
    """Flags the clicks of a group's users from addresses beyond the first ``max_ips`` of a user's period."""

    def __init__(self, max_ips: int, period: int):
        self.max_ips, self.period = max_ips, period

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.periods = handle.getMapState("periods", "uid string", "start long, ips array<string>")
        # The time of the group's only timer, in seconds, and the number of parts made so far.
        self.progress = handle.getValueState("progress", "timer long, parts long")
        self.waiting = handle.getMapState(
            "waiting", "minute long, part long",
            "seq array<long>, eventType array<string>, uid array<string>, timestamp array<long>, ip array<string>, "
            "impressionId array<string>",
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        timer, parts = self.progress.get() or (None, 0)
        earliest = None
        for batch in rows:
            for minute, clicks in batch.groupby(batch["timestamp"] // PART_SECONDS):
                self._wait(int(minute), parts, [clicks[name].tolist() for name in COLUMNS])
                parts += 1
            first = int(batch["timestamp"].min())
            earliest = first if earliest is None else min(first, earliest)
        self._wake(timer, earliest if timer is None else min(timer, earliest), parts)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        _, parts = self.progress.get()
        due, later = defaultdict(list), []
        for minute, part in list(self.waiting.keys()):
            if minute * PART_SECONDS * 1000 < watermark:
                due[minute].append(part)
            else:
                later.append(minute * PART_SECONDS)
        stored = {uid: (start, list(ips)) for (uid,), (start, ips) in list(self.periods.iterator())}
        periods, changed = dict(stored), set()
        for minute, numbers in sorted(due.items()):
            clicks, rest = [], []
            for part in numbers:
                for click in zip(*self.waiting.getValue((minute, part))):
                    (clicks if click[3] * 1000 < watermark else rest).append(click)
                self.waiting.removeKey((minute, part))
            if rest:
                self._wait(minute, parts, [list(values) for values in zip(*rest)])
                parts += 1
                later.append(min(click[3] for click in rest))
            clicks.sort(key=lambda click: (click[3], click[0]))
            changed.update(click[2] for click in clicks)
            flagged = self._judge(clicks, periods)
            if flagged:
                yield pd.DataFrame(flagged, columns=[*COLUMNS, "period_start"])
            # Later clicks of these users start a new period in any case.
            ended = min((minute + 1) * PART_SECONDS * 1000, watermark)
            periods = {uid: one for uid, one in periods.items() if (one[0] + self.period) * 1000 > ended}
        periods = {uid: one for uid, one in periods.items() if (one[0] + self.period) * 1000 > watermark}
        for uid in stored.keys() - periods.keys():
            self.periods.removeKey((uid,))
        for uid in changed & periods.keys():
            self.periods.updateValue((uid,), periods[uid])
        later += [start + self.period for start, _ in periods.values()]
        if later:
            self._wake(None, min(later), parts)
        else:
            self.progress.clear()

    def _wait(self, minute: int, part: int, columns: list[list]) -> None:
        self.waiting.updateValue((minute, part), tuple(columns))

    def _wake(self, old: int | None, new: int, parts: int) -> None:
        """Moves the timer to just after the second ``new``."""
        if old != new:
            if old is not None:
                self.handle.deleteTimer(old * 1000 + 1)
            self.handle.registerTimer(new * 1000 + 1)
        self.progress.update((new, parts))

    def _judge(self, clicks: list[tuple], periods: dict[str, tuple[int, list]]) -> list[tuple]:
        """The flagged ones of ``clicks``, which are in order; brings ``periods`` up to date."""
        flagged = []
        for click in clicks:
            uid, at, ip = click[2:5]
            start, ips = periods.get(uid) or (None, [])
            if start is None or at >= start + self.period:
                start, ips = periods[uid] = at, []
            if ip in ips:
                continue
            if len(ips) < self.max_ips:
                ips.append(ip)
            else:
                flagged.append((*click, start))
        return flagged

    def close(self) -> None:
        pass


def stream_ip_overflow(clicks: DataFrame, max_ips: int = MAX_IPS, period: int = PERIOD_SECONDS) -> DataFrame:
    """Flagged clicks of a watermarked click stream (``event_time``), with ``period_start``."""
    events = clicks.where(clicks["uid"].isNotNull()).select(*EVENT_COLUMNS, "event_time")
    groups = events.withColumn("user_group", F.pmod(F.xxhash64("uid"), F.lit(USER_GROUPS))).groupBy("user_group")
    return groups.transformWithStateInPandas(
        AddressOverflow(max_ips, period), OUTPUT_SCHEMA, outputMode="Append", timeMode="EventTime"
    )
