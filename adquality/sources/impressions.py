"""Captures stored by user and impression, for repeated analysis of what was shown and clicked.

Both captures are shuffled once, when they are stored. Joins and aggregations
by user and impression over the stored tables then need no shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adquality.session import run_folder

KEY = ("uid", "impressionId")

def stored_by_impression(events: DataFrame, buckets: int | None = None, table: str | None = None) -> DataFrame:
    """The events that have a user and an impression, stored in ``buckets`` by both.

    Events without one of them match nothing, and would all fall into a few
    buckets, so they are left out. Tables that are to be joined need the same
    number of buckets, by default the session's number of shuffle partitions. A ``table`` by
    name lasts, and later sessions read it with ``spark.table``. Without a
    name, the files lie in a run folder, and the catalog keeps no entry.
    """
    spark = events.sparkSession
    name = table or f"impressions_{uuid.uuid4().hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = events.where(F.col("uid").isNotNull() & F.col("impressionId").isNotNull())
    writer = keyed.repartition(buckets, *KEY).write.bucketBy(buckets, *KEY).sortBy(*KEY)
    if table is None:
        writer = writer.option("path", f"{run_folder(spark, 'impressions')}/{name}")
    writer.saveAsTable(name)
    stored = spark.table(name)
    if table is None:
        # The frame already knows its files and buckets.
        spark.sql(f"DROP TABLE {name}")
    return stored
