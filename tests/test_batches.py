"""Merged tables show every row once, whatever happens in between."""

import os

from pyspark.sql import functions as F

from adquality.schema import TOPIC_RECORD_SCHEMA
from adquality.sources import topics
from adquality.streaming import jobs, live

SCHEMA = "key long"


def test_ingest_decodes_a_record_once_and_reads_a_batch_in_several_tasks(spark, folder, monkeypatch):
    # Made-up records: every tenth fails to decode.
    event = '{"eventType": "click", "uid": "u", "timestamp": 5, "ip": "i", "impressionId": "m"}'
    rows = [(None, bytearray((event if at % 10 else "{").encode()), ("clicks", "displays")[at % 2], 0, at, None, 0) for at in range(400)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.parquet(f"{folder}/ad_topic_records.parquet")
    decoded, tasks = spark.sparkContext.accumulator(0), []
    decode, event_tables = topics.decode_records, live.event_tables

    @F.udf("string")
    def counted(topic):
        decoded.add(1)
        return topic

    def watched(*where):
        ingest = event_tables(*where)

        def each(batch, number):
            tasks.append(batch.select(F.spark_partition_id()).distinct().count())
            ingest(batch, number)

        return each

    monkeypatch.setattr(topics, "decode_records", lambda records: decode(records).withColumn("topic", counted("topic")))
    monkeypatch.setattr(live, "event_tables", watched)
    found = jobs.compact_event_store(spark, folder, chunks=2).select("topic", "events", "quarantined").collect()
    assert sorted(map(tuple, found)) == [("clicks", 160, 40), ("displays", 200, 0)]
    assert decoded.value == 400
    assert len(tasks) == 2 and min(tasks) > 1
