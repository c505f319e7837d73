"""Ingest and archive keep every record once, and the decoder takes values as sent. All records are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

from adquality.plans import sinks
from adquality.schema import TOPIC_RECORD_SCHEMA
from adquality.sources import topics
from adquality.streaming import jobs

START = datetime(2025, 3, 10, 9)


def record(offset: int, hours: float = 0, value: str | None = None):
    value = value or '{"eventType":"click","uid":"u","timestamp":1741600000,"ip":"10.0.0.1","impressionId":"i"}'
    return (None, bytearray(value.encode()), "clicks", 0, offset, START + timedelta(hours=hours), 0)


def test_late_and_recaptured_records_arrive_once(spark, tmp_path):
    table = str(tmp_path / "ad_topic_records.parquet")
    for rows in ([record(0)], [record(2, 5)], [record(1, -3), record(0)], [record(2, 5), record(3, 6)]):
        spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(table)
    for job in (jobs.ingest_topic_events, jobs.archive_capture):
        found = job(spark, str(tmp_path), max_files_per_trigger=1)
        assert sorted(row.offset for row in found.collect()) == [0, 1, 2, 3]


def decoded(spark, uid: str = '"u"', timestamp: str = "1741600000", extra: str = ""):
    value = f'{{"eventType":"click","uid":{uid},"timestamp":{timestamp},"ip":"10.0.0.1","impressionId":"i"}}{extra}'
    return topics.decode_records(spark.createDataFrame([record(0, value=value)], TOPIC_RECORD_SCHEMA)).first()


def test_numbers_keep_their_digits(spark):
    for uid in ("7.50", "1e3", "7", "111111111111111111111111111111111111111111"):
        assert decoded(spark, uid=uid).uid == uid


def test_text_after_the_object_is_malformed(spark):
    assert decoded(spark).reason is None
    assert decoded(spark, extra=" xyz").reason == topics.MALFORMED
    assert decoded(spark, extra="{}").reason == topics.MALFORMED


def test_a_timestamp_beyond_any_calendar_does_not_stop_the_job(spark):
    row = decoded(spark, timestamp="1741600000000000")
    assert (row.reason, row.timestamp, row.event_time) == (None, 1741600000000000, None)


def test_a_detector_without_findings_leaves_no_old_lines(spark, tmp_path):
    events = spark.createDataFrame([("click", "u", 1, "10.0.0.1", "i")], "eventType string, uid string, timestamp long, ip string, impressionId string")
    folder = str(tmp_path / "frauds")
    sinks.write_fraud_text({"one": events, "two": events}, folder)
    sinks.write_fraud_text({"one": events.limit(0), "two": events}, folder)
    assert [row.detector for row in sinks.read_fraud_text(spark, folder).collect()] == ["two"]
