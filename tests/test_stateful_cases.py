"""The stateful many-address rule: batch, stream in micro-batches, and a plain loop agree."""

import random

from adquality.operators import stateful
from adquality.streaming import stateful as live
from adquality.streaming.sources import with_event_time
from adquality.schema import CAPTURE_SCHEMA
from tests.helpers import T0, events

# (micro-batch, second, address, flagged); addresses are made up.
STEPS = [(1, t, f"p{t}", False) for t in range(10)] + [
    (2, 10, "p10", True), (2, 11, "p0", False), (2, 12, "p10", True), (3, 60, "p10", False),
]


def _loop(rows, max_ips=10, period=60):
    """A plain loop over (uid, ts, seq, ip) rows, in (timestamp, seq) order per user."""
    out, starts, stored = set(), {}, {}
    for uid, ts, seq, ip in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if uid not in starts or ts >= starts[uid] + period:
            starts[uid], stored[uid] = ts, set()
        if ip not in stored[uid]:
            if len(stored[uid]) < max_ips:
                stored[uid].add(ip)
            else:
                out.add(seq)
    return out


def test_batch_rule(spark):
    clicks = events(spark, [("u", t, ip, "i") for _, t, ip, _ in STEPS])
    flagged = sorted(r["timestamp"] - T0 for r in stateful.ip_overflow(clicks).collect())
    assert flagged == [t for _, t, _, f in STEPS if f]


def test_batch_equals_loop_on_random_traffic(spark):
    rng = random.Random(7)
    rows = [(f"u{rng.randrange(3)}", rng.randrange(400), f"10.0.0.{rng.randrange(14)}") for _ in range(600)]
    rows += [("u0", 5, None), ("u1", 7, None)]
    clicks = events(spark, [(u, t, ip, "i") for u, t, ip in rows])
    got = {r["seq"] for r in stateful.ip_overflow(clicks).collect()}
    assert got == _loop([(u, t, i, ip) for i, (u, t, ip) in enumerate(rows)])


def test_stream_in_micro_batches(spark, row_state, folder):
    src = f"{folder}/clicks"
    for batch in (1, 2, 3):
        rows = [(str(i), "click", "u", T0 + t, ip, "i") for i, (b, t, ip, _) in enumerate(STEPS) if b == batch]
        spark.createDataFrame([(int(s), e, u, t, ip, imp) for s, e, u, t, ip, imp in rows], CAPTURE_SCHEMA) \
            .coalesce(1).write.parquet(f"{src}/batch={batch}")
    stream = spark.readStream.schema(CAPTURE_SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    q = (live.stream_ip_overflow(with_event_time(stream, "1 second")).writeStream.format("memory")
         .queryName("overflow_cases").outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    flagged = sorted(r["timestamp"] - T0 for r in spark.table("overflow_cases").collect())
    assert flagged == [t for _, t, _, f in STEPS if f]


def test_period_walk_across_arrow_batches(spark):
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rng = random.Random(11)
        rows = [(f"u{rng.randrange(2)}", rng.randrange(2000), f"10.0.0.{rng.randrange(13)}") for _ in range(900)]
        clicks = events(spark, [(u, t, ip, "i") for u, t, ip in rows])
        got = {r["seq"] for r in stateful.ip_overflow(clicks).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert got == _loop([(u, t, i, ip) for i, (u, t, ip) in enumerate(rows)])


def test_stream_equals_batch_when_rows_arrive_out_of_order(spark, row_state, folder):
    rng = random.Random(5)
    rows = [(f"u{rng.randrange(3)}", rng.randrange(300), f"10.0.0.{rng.randrange(14)}") for _ in range(400)]
    data = [(i, "click", u, T0 + t, ip, "i") for i, (u, t, ip) in enumerate(rows)]
    rng.shuffle(data)
    src = f"{folder}/shuffled"
    for b in range(4):
        spark.createDataFrame(data[b::4], CAPTURE_SCHEMA).coalesce(1).write.parquet(f"{src}/batch={b}")
    end = [(10**9, "click", "zz-end", T0 + 10**6, "x", "i")]
    stream = spark.readStream.schema(CAPTURE_SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    q = (live.stream_ip_overflow(with_event_time(stream, "1000 seconds")).writeStream.format("memory")
         .queryName("overflow_shuffled").outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    spark.createDataFrame(end, CAPTURE_SCHEMA).write.parquet(f"{src}/batch=9")
    q = (live.stream_ip_overflow(with_event_time(stream, "1000 seconds")).writeStream.format("memory")
         .queryName("overflow_shuffled_2").outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.table("overflow_shuffled").count() == 0
    got = {r["seq"] for r in spark.table("overflow_shuffled_2").collect()}
    assert got == _loop([(u, t, i, ip) for i, (u, t, ip) in enumerate(rows)])


def test_waiting_clicks_are_not_written_again(spark, row_state, folder):
    src = f"{folder}/steady"
    for b in range(6):
        rows = [("u", 30 * b + i % 30, f"10.0.0.{i}", "i") for i in range(50)]
        events(spark, rows).coalesce(1).write.parquet(f"{src}/batch={b}")
    stream = spark.readStream.schema(CAPTURE_SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    q = (live.stream_ip_overflow(with_event_time(stream, "1000 seconds")).writeStream.format("memory")
         .queryName("overflow_steady").outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    written = [p["stateOperators"][0]["numRowsUpdated"] for p in q.recentProgress if p["numInputRows"]]
    assert len(written) == 6
    assert max(written[1:]) <= written[0] + 1


def test_users_with_few_clicks_share_their_state(spark, row_state, folder):
    users = 6000
    events(spark, [(f"u{i}", i % 50, "p", "i") for i in range(users)]).coalesce(1).write.parquet(f"{folder}/many")
    stream = spark.readStream.schema(CAPTURE_SCHEMA).parquet(f"{folder}/many")
    q = (live.stream_ip_overflow(with_event_time(stream, "1000 seconds")).writeStream.format("memory")
         .queryName("overflow_many").outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in q.recentProgress) < users
