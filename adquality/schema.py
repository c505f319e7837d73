"""Fixed schemas of the event, topic-record and blocklist tables."""

from __future__ import annotations

from pyspark.sql import types as T

# One captured click or display event, in the capture's column order.
CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("uid", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("impressionId", T.StringType()),
    ]
)
EVENT_COLUMNS = [f.name for f in CAPTURE_SCHEMA.fields]

# A raw record as a message-queue consumer delivers it.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
RECORD_ID = ["topic", "partition", "offset"]

BLOCKLIST_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

# Topic names and the event role each one carries.
CLICK_TOPIC = "clicks"
DISPLAY_TOPIC = "displays"
TOPIC_ROLES = {CLICK_TOPIC: "click", DISPLAY_TOPIC: "display"}

# Table names inside a tables folder.
CLICKS = "click_capture"
DISPLAYS = "display_capture"
TOPIC_RECORDS = "ad_topic_records"
BLOCKLIST = "ip_blocklist"
