"""Ad traffic quality on Spark.

Batch and Structured Streaming jobs that read ad click and display events,
flag invalid traffic (blocked addresses, click bursts, users spread over too
many addresses, clicks that precede or lack a display), profile captured
traffic to choose thresholds, and report click-through rate (CTR) before and
after cleaning.

Every operator is a function from DataFrames to DataFrames; the ``jobs``
module wires them to tables stored in one folder.
"""

__all__ = ["jobs", "schema", "session"]
