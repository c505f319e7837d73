"""Click-through rate: clicks over displays per key and minute.

CTR per user-minute is computed without a join: clicks and displays are tagged,
unioned and counted in one aggregation keyed by (key, window), with map-side
partial counts. Keys lacking either side have no row, so CTR is never 0, and it
may exceed 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adquality.functions.columns import ratio, tumble_start
from adquality.operators.rules import window_key, _with_window_start

CTR_WINDOW_SECONDS = 60


def counts_per_minute(events: DataFrame, name: str, keys: Sequence[str] = ("uid",),
                      window_seconds: int = CTR_WINDOW_SECONDS) -> DataFrame:
    """Rows per key and window as column ``name``; rows with a null key are ignored."""
    df = events
    for key in keys:
        df = df.where(F.col(key).isNotNull())
    return df.groupBy(*keys, tumble_start("timestamp", window_seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias(name)
    )


def ctr_by_key(clicks: DataFrame, displays: DataFrame, keys: Sequence[str] = ("uid",),
               window_seconds: int = CTR_WINDOW_SECONDS, time_col: str = "event_time",
               click_time_col: str | None = None) -> DataFrame:
    """``clicks``, ``displays`` and ``ctr`` per key and window with both sides present.

    On streaming input each side is windowed on its own event time
    (``click_time_col`` lets the clicks come from an earlier windowed result),
    and each (key, window) is emitted once, after the watermark passes it.
    """
    def side(df: DataFrame, is_click: bool, tcol: str) -> DataFrame:
        for key in keys:
            df = df.where(F.col(key).isNotNull())
        return df.select(*keys, window_key(df, window_seconds, tcol), F.lit(is_click).alias("_click"))

    c = side(clicks, True, click_time_col or time_col)
    d = side(displays, False, time_col)
    tagged = c.unionByName(d)
    key = "window" if tagged.isStreaming else "window_start"
    counts = tagged.groupBy(*keys, key).agg(
        F.count_if(F.col("_click")).alias("clicks"), F.count_if(~F.col("_click")).alias("displays")
    )
    both = counts.where((F.col("clicks") > 0) & (F.col("displays") > 0))
    both = _with_window_start(both)
    extra = ["window"] if tagged.isStreaming else []
    return both.select(*keys, "window_start", "clicks", "displays", ratio("clicks", "displays").alias("ctr"), *extra)


def ctr_stages(stages: dict[str, DataFrame], displays: DataFrame, keys: Sequence[str] = ("uid",),
               window_seconds: int = CTR_WINDOW_SECONDS, time_col: str = "event_time",
               stage_time_cols: dict[str, str] | None = None) -> DataFrame:
    """CTR of several click sets (``stage`` -> clicks) against the same displays, in one pass.

    Every click set and the displays are tagged and counted in a single
    aggregation, so the displays are read and shuffled once however many
    stages there are; the stages are then split out with ``explode``.
    Output: ``stage``, the keys, ``window_start``, ``clicks``, ``displays``, ``ctr``.
    """
    stage_time_cols = stage_time_cols or {}

    def side(df: DataFrame, tag, tcol: str) -> DataFrame:
        for key in keys:
            df = df.where(F.col(key).isNotNull())
        return df.select(*keys, window_key(df, window_seconds, tcol), F.lit(tag).cast("string").alias("_stage"))

    parts = [side(df, name, stage_time_cols.get(name, time_col)) for name, df in stages.items()]
    tagged = parts[0]
    for part in parts[1:]:
        tagged = tagged.unionByName(part)
    tagged = tagged.unionByName(side(displays, None, time_col))
    key = "window" if tagged.isStreaming else "window_start"
    counts = tagged.groupBy(*keys, key).agg(
        *[F.count_if(F.col("_stage") == name).alias(f"_n{i}") for i, name in enumerate(stages)],
        F.count_if(F.col("_stage").isNull()).alias("displays"),
    )
    split = counts.withColumn("_s", F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(f"_n{i}").alias("clicks")) for i, name in enumerate(stages)
    ])))
    out = _with_window_start(split.where((F.col("_s.clicks") > 0) & (F.col("displays") > 0)))
    return out.select(
        F.col("_s.stage").alias("stage"), *keys, "window_start", F.col("_s.clicks").alias("clicks"), "displays",
        ratio(F.col("_s.clicks"), F.col("displays")).alias("ctr"),
    )


def mean_ctr(values: DataFrame, stage_names: Sequence[str]) -> DataFrame:
    """One row per stage of ``values`` (stage, ctr): ``n_rows`` and the unweighted mean of ``ctr``.

    A single global aggregation computes every stage's count and mean, and
    ``stack`` turns them into rows, so every name in ``stage_names`` gets a row
    (with a null mean when the stage is empty) without a join or a sort.
    """
    stage = F.col("stage")
    aggs = []
    for i, name in enumerate(stage_names):
        aggs.append(F.count_if(stage == name).alias(f"n{i}"))
        aggs.append(F.avg(F.when(stage == name, F.col("ctr"))).alias(f"m{i}"))
    rows = ", ".join(f"'{name}', n{i}, m{i}" for i, name in enumerate(stage_names))
    return values.agg(*aggs).selectExpr(f"stack({len(stage_names)}, {rows}) as (stage, n_rows, mean_ctr)")
