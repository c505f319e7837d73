"""Live results equal their statements however records are ordered and split into batches, also across a restart."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from adquality.schema import TOPIC_RECORD_SCHEMA
from adquality.streaming import results
from tests.compare import normalize
from tests.helpers import T0, blocklist

NAMES = ["live_fraud_logs", "live_ingest_health", "live_blocklist", "live_fraud_incidents", "live_billing", "live_two_stream_detection"]


def record(topic, offset, uid, second, ip="192.0.2.1", imp="i", arrives=None, value=None):
    """A made-up topic record, stamped ``second`` after T0 by the client and ``arrives`` after it by the broker."""
    event = {"eventType": topic[:-1], "uid": uid, "timestamp": T0 + second, "ip": ip, "impressionId": imp}
    when = dt.datetime.fromtimestamp(T0 + (second if arrives is None else arrives), dt.timezone.utc)
    return None, (value or json.dumps(event)).encode(), topic, 0, offset, when, 0


@pytest.fixture(scope="module")
def traffic():
    """Made-up traffic around the edges of windows, minutes and hours, with wrong clocks and very late records."""
    rows = [record("clicks", at, "burst", 3598 + at) for at in range(4)]
    rows += [record("clicks", 10 + at, "proxies", 3600 + 13 * at, f"192.0.2.{at}") for at in range(4)]
    rows += [record("clicks", 20 + at, f"h{at}", 60 * at, "198.51.100.9") for at in range(55)]
    rows += [record("clicks", 100, "fast", 3300, arrives=5), record("clicks", 101, "fast", 4000, arrives=7200)]
    rows += [record("clicks", 102, "listed", 30, "203.0.113.1", arrives=9000), record("clicks", 103, "x", 0, value="no JSON")]
    rows += [record("displays", 0, "buyer", 3400, imp="a"), record("displays", 1, "buyer", 3610, imp="a")]
    rows += [record("displays", 2, "buyer", 3700, imp="b"), record("displays", 3, "early", 3665, imp="c")]
    rows += [record("clicks", 110, "buyer", 3605, imp="a"), record("clicks", 111, "buyer", 3620, imp="a")]
    rows += [record("clicks", 112, "buyer", 3699, imp="b"), record("clicks", 113, "buyer", 4301, imp="b")]
    rows += [record("clicks", 114, "early", 3664, imp="c"), record("clicks", 115, "buyer", 4300, imp="b")]
    return rows + rows[3:9] + rows[-2:]


def test_a_blocklist_entry_counts_while_the_job_runs(spark, folder):
    blocklist(spark, []).write.parquet(f"{folder}/list")
    rule = results.LiveBlocklist(spark, f"{folder}/out", f"{folder}/list")
    rule.update(spark.createDataFrame([record("clicks", 0, "a", 0)], TOPIC_RECORD_SCHEMA), 0)
    blocklist(spark, ["192.0.2.1"]).write.mode("append").parquet(f"{folder}/list")
    for _ in range(2):  # The second time stands for a batch repeated after a failure.
        rule.update(spark.createDataFrame([record("clicks", 1, "a", 1)], TOPIC_RECORD_SCHEMA), 1)
    clean, blocked = (spark.read.parquet(f"{folder}/out/{name}").select(F.col("seq")).collect() for name in ("clean", "blocked"))
    assert (clean, blocked) == ([(0,)], [(1,)])


def test_heavy_addresses_are_listed_once(spark, folder):
    blocklist(spark, []).write.parquet(f"{folder}/list")
    rule = results.LiveBlocklist(spark, f"{folder}/out", f"{folder}/list")
    for batch in range(3):
        rows = [record("clicks", 40 * batch + at, "a", 40 * batch + at) for at in range(40)]
        rule.update(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA), batch)
    listed = spark.read.parquet(f"{folder}/list").collect()
    assert [(row.ip, row.listed_at.replace(tzinfo=dt.timezone.utc).timestamp()) for row in listed] == [("192.0.2.1", T0 + 50)]
    assert rule.blocked_clicks().count() == 70
