"""Exact quantiles of very many values, by selection of ranks.

Values are first counted, so equal ones are one row. A sketch splits the
distinct values into ranges of about equal numbers of them. The weights of the
ranges tell which of them hold the wanted ranks, and only those are sorted. No
task ever has all distinct values, and the sketch affects the size of the
ranges only, never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 256


def value_counts(values: DataFrame, column: str) -> DataFrame:
    """Per distinct value of ``column`` that isn't null: ``value`` as a double, and its number of rows as ``weight``."""
    value = F.col(column).cast("double").alias("value")
    return values.select(value).where("value IS NOT NULL").groupBy("value").agg(F.count("*").alias("weight"))


def exact_quantiles(counts: DataFrame, by: str, quantiles: list[float], ranges: int = RANGES) -> DataFrame:
    """Per series ``by``: ``n`` values, and an array ``quantiles`` in the order asked for.

    ``counts`` has a row per series and distinct ``value``, with its ``weight``.
    A quantile q lies at the 0-based position q * (n - 1) of the sorted values,
    and between two of them it is interpolated. A series without rows is absent.
    ``counts`` is read several times, so it should be a stored table.
    """
    steps = [step / ranges for step in range(1, ranges)]
    splits = counts.groupBy(by).agg(
        F.percentile_approx("value", steps, 20 * ranges).alias("_splits"), F.sum("weight").alias("n")
    )
    at_most = F.size(F.filter("_splits", lambda split: split < F.col("value")))
    placed = counts.join(F.broadcast(splits), by).withColumn("_range", at_most)

    weights = placed.groupBy(by, "_range").agg(F.sum("weight").alias("_weight"), F.first("n").alias("n"))
    earlier = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = weights.withColumn("_before", F.coalesce(F.sum("_weight").over(earlier), F.lit(0)))

    # Two ranks for each quantile: those next to its position, which may lie in different ranges.
    asked = F.array(*(F.struct(F.lit(at).alias("at"), F.lit(float(q)).alias("q")) for at, q in enumerate(quantiles)))
    position = F.col("_asked.q") * (F.col("n") - 1)
    wanted = (
        starts.withColumn("_asked", F.explode(asked))
        .withColumn("_rank", F.explode(F.array(F.floor(position), F.ceil(position))))
        .where((F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_weight")))
        .groupBy(by, "_range", "_before")
        .agg(F.collect_set(F.struct("_asked.at", (position - F.floor(position)).alias("part"), "_rank",
                                   F.floor(position).alias("low"))).alias("_wanted"))
    )
    inside = placed.drop("_splits").join(F.broadcast(wanted), [by, "_range"])
    running = Window.partitionBy(by, "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("_before") + F.sum("weight").over(running)
    found = (
        inside.withColumn("_last", last)
        .withColumn("_hit", F.explode("_wanted"))
        .where((F.col("_hit._rank") < F.col("_last")) & (F.col("_hit._rank") >= F.col("_last") - F.col("weight")))
    )
    low = F.max(F.when(F.col("_hit._rank") == F.col("_hit.low"), F.col("value")))
    high = F.max("value")
    each = found.groupBy(by, "n", F.col("_hit.at").alias("at"), F.col("_hit.part").alias("part")).agg(
        low.alias("low"), high.alias("high")
    )
    value = F.col("low") + F.col("part") * (F.col("high") - F.col("low"))
    ordered = F.array_sort(F.collect_list(F.struct("at", value.alias("value"))))
    return each.groupBy(by, "n").agg(ordered["value"].alias("quantiles"))
