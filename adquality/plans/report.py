"""The offline capture analysis as one batch job producing one report table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adquality.operators import attribution, profiling

REPORT_METRICS = [
    "click_rows", "display_rows", "click_span_seconds", "display_span_seconds", "global_ctr",
    "users_over_ip_limit", "bucket_burst_groups", "heavy_ips", "heavy_users",
    "unbacked_click_rows", "unbacked_click_span_seconds",
]


def _count(df: DataFrame):
    return df.agg(F.count(F.lit(1))).scalar()


def offline_capture_profile(clicks: DataFrame, displays: DataFrame) -> DataFrame:
    """One (metric, value) row per figure of the analysis: sizes, spans, CTR and threshold counts.

    Every figure is a scalar subquery over the captures, evaluated by Spark as
    its own distributed aggregation; the report itself is a single row unpivoted.
    """
    spans = profiling.capture_span(clicks, displays)
    unbacked = attribution.unbacked_click_span(
        attribution.unbacked_clicks(attribution.click_display_left_join(clicks, displays))
    )
    ctr = profiling.global_ctr(clicks, displays)
    figures = {
        "click_rows": _count(clicks),
        "display_rows": _count(displays),
        "click_span_seconds": spans.where(F.col("role") == "click").select("span_seconds").scalar(),
        "display_span_seconds": spans.where(F.col("role") == "display").select("span_seconds").scalar(),
        "global_ctr": ctr.select("ctr").scalar(),
        "users_over_ip_limit": _count(profiling.users_over_ip_limit(profiling.ips_per_user(clicks))),
        "bucket_burst_groups": _count(profiling.bucket_bursts(clicks)),
        "heavy_ips": _count(profiling.heavy_ips(profiling.clicks_per_ip(clicks))),
        "heavy_users": _count(profiling.heavy_users(profiling.clicks_per_user(clicks))),
        "unbacked_click_rows": unbacked.select("n_rows").scalar(),
        "unbacked_click_span_seconds": unbacked.select("span_seconds").scalar(),
    }
    row = clicks.sparkSession.range(1).select(*[v.cast("double").alias(k) for k, v in figures.items()])
    pairs = ", ".join(f"'{m}', `{m}`" for m in REPORT_METRICS)
    return row.selectExpr(f"stack({len(REPORT_METRICS)}, {pairs}) as (metric, value)")
