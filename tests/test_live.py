"""The live job on a folder that keeps getting records: both sides run together, also across a restart."""

import json

from adquality.schema import TOPIC_RECORD_SCHEMA
from adquality.streaming import live
from tests.helpers import T0, blocklist, records


def click(offset, uid, second, ip="192.0.2.1"):
    """A made-up click record."""
    event = {"eventType": "click", "uid": uid, "timestamp": T0 + second, "ip": ip, "impressionId": "i"}
    return "clicks", offset, json.dumps(event)


def run(spark, folder):
    stream = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    queries = live.start(stream, blocklist(spark, ["203.0.113.1"]), f"{folder}/out", processingTime="0 seconds")
    try:
        assert all(query.isActive for query in queries)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return sorted(map(tuple, live.read_fraud_logs(spark, f"{folder}/out/detection").collect()))


def test_live_job_logs_frauds_and_restarts(spark, folder):
    def arrive(*rows):
        records(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/in")

    burst = [click(at, "a", 60 + at) for at in range(3)]
    arrive(*burst, click(3, "b", 70, "203.0.113.1"), ("clicks", 4, "no JSON"))
    found = [("blocked_ip", f"Event(click,b,{T0 + 70},203.0.113.1,i)"), ("too_many_clicks", f"Event(click,a,{T0 + 60},192.0.2.1,i)")]
    assert run(spark, folder) == found
    # The burst is captured again, and a fourth address decides the minute of c.
    arrive(*burst, *[click(10 + at, "c", 60 + 10 * at, f"192.0.2.{at}") for at in range(4)])
    arrive(click(20, "d", 7200), click(5, "late", 0))
    assert run(spark, folder) == [
        ("blocked_ip", f"Event(click,b,{T0 + 70},203.0.113.1,i)"),
        ("too_many_clicks", f"Event(click,a,{T0 + 60},192.0.2.1,i)"),
        ("too_many_ips", f"Event(click,c,{T0 + 60},192.0.2.0,i)"),
    ]
    clicks = spark.read.parquet(f"{folder}/out/clicks")
    assert sorted(row.offset for row in clicks.collect()) == [0, 1, 2, 3, 5, 10, 11, 12, 13, 20]
    assert spark.read.parquet(f"{folder}/out/quarantine").select("offset", "reason").collect() == [(4, "malformed")]


def test_late_clicks_and_fast_clocks_hide_nothing(spark, folder):
    """A listed click comes hours late, and a clock that runs ahead comes before a burst, each in a batch of its own."""
    for rows in ([click(0, "fast", 3300)], [click(1, "x", 9000)], [click(2, "listed", 5, "203.0.113.1")],
                 [click(at, "late", at) for at in (3, 4)], [click(2, "listed", 5, "203.0.113.1"), click(5, "late", 4)]):
        records(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    assert run(spark, folder) == [
        ("blocked_ip", f"Event(click,listed,{T0 + 5},203.0.113.1,i)"), ("too_many_clicks", f"Event(click,late,{T0 + 3},192.0.2.1,i)")
    ]
