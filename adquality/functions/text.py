"""Text form of doubles as the JVM prints them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(value: Column | str) -> Column:
    """Shortest decimal that reads back as the same double, as Java's ``Double.toString``.

    At least one digit follows the point (``1.0``); magnitudes below 0.001 or from
    10^7 up use scientific form (``1.0E-4``). Spark's own double-to-string cast
    follows the same rules, so the work stays in the JVM.
    """
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("double").cast("string")
