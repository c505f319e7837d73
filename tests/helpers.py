"""Building small tables for tests."""

from __future__ import annotations

import os

from adquality.schema import BLOCKLIST_SCHEMA, CAPTURE_SCHEMA, TOPIC_RECORD_SCHEMA

# Times are seconds after T0, the start of a minute.
T0 = 1704067200


def events(spark, rows, event_type="click"):
    """Capture rows from (uid, seconds after T0, ip, impressionId) tuples, numbered in order."""
    data = [(i, event_type, uid, T0 + t, ip, imp) for i, (uid, t, ip, imp) in enumerate(rows)]
    return spark.createDataFrame(data, CAPTURE_SCHEMA)


def blocklist(spark, ips):
    import datetime as dt

    listed = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(ip, listed, "manual", None) for ip in ips], BLOCKLIST_SCHEMA)


def records(spark, rows):
    """Topic records from (topic, offset, value text or None) tuples."""
    import datetime as dt

    when = dt.datetime(2024, 1, 1)
    data = [(None, None if v is None else v.encode(), topic, 0, off, when, 0) for topic, off, v in rows]
    return spark.createDataFrame(data, TOPIC_RECORD_SCHEMA)


def write_tables(folder, clicks=None, displays=None, blocked=None, recs=None):
    """Writes the given frames as a tables folder and returns its path."""
    for name, df in (("click_capture", clicks), ("display_capture", displays), ("ip_blocklist", blocked),
                     ("ad_topic_records", recs)):
        if df is not None:
            df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
