"""The click-cleaning chain and the CTR it feeds.

The main job applies three rules to clicks in a fixed order, each seeing only
the previous rule's survivors: blocked addresses, then click bursts, then many
addresses per user-minute. The windowed rules keep one click per window, so at
most one click per user-minute reaches the cleaned CTR (which is therefore
``1 / displays``). The lossless variant keeps every click of a clean window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adquality.functions.columns import ratio, tumble_start
from adquality.operators import rules
from adquality.operators.ctr import ctr_by_key, ctr_stages, mean_ctr
from adquality.schema import EVENT_COLUMNS


@dataclass
class Cleaning:
    """Every stage of the click chain: the fraud side of each rule and the survivors."""

    blocked: DataFrame
    bursts: DataFrame
    many_ips: DataFrame
    clean: DataFrame


def clean_click_chain(clicks: DataFrame, blocklist: DataFrame, order: Sequence[str] = rules.ORDER,
                      burst_window: int = rules.BURST_WINDOW_SECONDS,
                      min_clicks: int = rules.BURST_MIN_CLICKS,
                      ip_window: int = rules.IP_WINDOW_SECONDS, max_ips: int = rules.MAX_IPS) -> Cleaning:
    """Blocked-address, burst and many-IP rules chained on ``clicks``.

    Works on batch and streaming frames; a streaming frame must carry a
    watermarked ``event_time``.
    """
    passed = rules.blocked_ip_clean(clicks, blocklist)
    blocked = rules.blocked_ip_fraud(clicks, blocklist)
    counts = rules.burst_counts(passed, burst_window, order)
    bursts = rules.burst_fraud(counts, min_clicks)
    survivors = rules.burst_clean(counts, min_clicks).drop("n_clicks")
    time_col = "window" if survivors.isStreaming else "event_time"
    ip_counts = rules.user_ip_counts(survivors, ip_window, order, time_col=time_col)
    return Cleaning(
        blocked=blocked,
        bursts=bursts,
        many_ips=rules.many_ips_fraud(ip_counts, max_ips),
        clean=rules.many_ips_clean(ip_counts, max_ips),
    )


def clean_clicks(clicks: DataFrame, blocklist: DataFrame, **params) -> DataFrame:
    """The clicks surviving the three chained rules, at most one per user-minute."""
    return clean_click_chain(clicks, blocklist, **params).clean.select(*EVENT_COLUMNS, "window_start")


def ctr_by_user(clicks: DataFrame, displays: DataFrame) -> DataFrame:
    """Raw CTR per user-minute over all clicks and displays."""
    return ctr_by_key(clicks, displays, ["uid"])


def ctr_cleaned(clicks: DataFrame, displays: DataFrame, blocklist: DataFrame) -> DataFrame:
    """CTR per user-minute of the cleaned clicks against all displays."""
    return ctr_by_key(clean_clicks(clicks, blocklist), displays, ["uid"])


STAGES = ["raw", "cleaned"]


def ctr_raw_and_cleaned(clicks: DataFrame, displays: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Per-user-minute CTR of all clicks (stage ``raw``) and of the clean clicks (``cleaned``).

    One aggregation counts both click sets against the displays.
    """
    stages = {"raw": clicks, "cleaned": clean_click_chain(clicks, blocklist).clean}
    time_cols = {"cleaned": "window"} if clicks.isStreaming else {}
    return ctr_stages(stages, displays, stage_time_cols=time_cols)


def ctr_before_after(clicks: DataFrame, displays: DataFrame, blocklist: DataFrame) -> DataFrame:
    """The headline: unweighted mean of per-user-minute CTR, raw and cleaned."""
    return mean_ctr(ctr_raw_and_cleaned(clicks, displays, blocklist), STAGES)


# ---------------------------------------------------------------- lossless variant

def clean_clicks_lossless(clicks: DataFrame, blocklist: DataFrame,
                          burst_window: int = rules.BURST_WINDOW_SECONDS,
                          min_clicks: int = rules.BURST_MIN_CLICKS,
                          ip_window: int = rules.IP_WINDOW_SECONDS, max_ips: int = rules.MAX_IPS) -> DataFrame:
    """The same three rules in the same order, but clean windows keep every click.

    Each windowed rule finds its fraud windows with an aggregation and removes
    their clicks with an anti-join, so no window's clicks are gathered in one place.
    """
    passed = rules.blocked_ip_clean(clicks, blocklist)
    no_bursts = rules.drop_groups(passed, rules.burst_groups(passed, burst_window, min_clicks), burst_window)
    return rules.drop_groups(no_bursts, rules.many_ip_groups(no_bursts, ip_window, max_ips), ip_window)


def ctr_cleaned_lossless(clicks: DataFrame, displays: DataFrame, blocklist: DataFrame) -> DataFrame:
    return ctr_by_key(clean_clicks_lossless(clicks, blocklist), displays, ["uid"])


# ---------------------------------------------------------------- independent verdicts

RULE_NAMES = ["blocked_ip", "burst", "many_ips"]


def fraud_verdicts(clicks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Every click with the verdict of each rule judged on all clicks, and ``is_fraud``."""
    flagged = rules.flag_blocked(clicks, blocklist, "blocked_ip")
    flagged = rules.flag_groups(flagged, rules.burst_groups(clicks), rules.BURST_WINDOW_SECONDS, "burst")
    flagged = rules.flag_groups(flagged, rules.many_ip_groups(clicks), rules.IP_WINDOW_SECONDS, "many_ips")
    return flagged.withColumn("is_fraud", F.col("blocked_ip") | F.col("burst") | F.col("many_ips"))


def rule_overlap(verdicts: DataFrame) -> DataFrame:
    """Clicks flagged by each rule and by each pair of rules (``rule_a <= rule_b``)."""
    pairs = [(a, b) for i, a in enumerate(RULE_NAMES) for b in RULE_NAMES[i:]]
    counts = verdicts.agg(*[F.count_if(F.col(a) & F.col(b)).alias(f"{a}__{b}") for a, b in pairs])
    rows = ", ".join(f"'{a}', '{b}', `{a}__{b}`" for a, b in pairs)
    return counts.selectExpr(f"stack({len(pairs)}, {rows}) as (rule_a, rule_b, n_clicks)")


def rule_hits_by_minute(verdicts: DataFrame, displays: DataFrame) -> DataFrame:
    """Per minute: clicks, displays, hits of each rule, fraud clicks and clean clicks."""
    minute = tumble_start("timestamp", 60).alias("window_start")
    c = verdicts.select(minute, F.lit(True).alias("_click"), "blocked_ip", "burst", "many_ips", "is_fraud")
    d = displays.select(minute, F.lit(False).alias("_click"), *[F.lit(False).alias(n) for n in [*RULE_NAMES, "is_fraud"]])
    agg = c.unionByName(d).groupBy("window_start").agg(
        F.count_if("_click").alias("clicks"),
        F.count_if(~F.col("_click")).alias("displays"),
        *[F.count_if(n).alias(n) for n in RULE_NAMES],
        F.count_if("is_fraud").alias("fraud"),
    )
    return agg.withColumn("clean", F.col("clicks") - F.col("fraud"))


def ctr_by_minute(clicks: DataFrame, displays: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Overall CTR per minute, raw and cleaned, as totals over all users."""
    minute = tumble_start("timestamp", 60).alias("window_start")
    kinds = (
        clicks.select(minute, F.lit("raw").alias("_k"))
        .unionByName(clean_clicks(clicks, blocklist).select(minute, F.lit("clean").alias("_k")))
        .unionByName(displays.select(minute, F.lit("display").alias("_k")))
    )
    agg = kinds.groupBy("window_start").agg(
        F.count_if(F.col("_k") == "raw").alias("raw_clicks"),
        F.count_if(F.col("_k") == "clean").alias("clean_clicks"),
        F.count_if(F.col("_k") == "display").alias("displays"),
    )
    return agg.select(
        "window_start", "raw_clicks", "clean_clicks", "displays",
        ratio("raw_clicks", "displays").alias("raw_ctr"), ratio("clean_clicks", "displays").alias("clean_ctr"),
    )


def user_minute_profile(clicks: DataFrame, displays: DataFrame, blocklist: DataFrame) -> DataFrame:
    """The evidence behind every rule per user-minute, in one row.

    Clicks, displays, distinct click addresses (null as one), the peak count of
    one 5-second window and clicks from listed addresses. Each measure is a
    partial aggregate; they are unioned and combined by one final aggregation
    instead of being joined.
    """
    c = rules.flag_blocked(clicks.where(F.col("uid").isNotNull()), blocklist, "_blocked")
    minute = tumble_start("timestamp", 60).alias("window_start")
    per5 = c.groupBy("uid", minute, tumble_start("timestamp", 5).alias("_w5")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("_blocked").alias("b")
    )
    click_part = per5.groupBy("uid", "window_start").agg(
        F.sum("n").alias("clicks"), F.max("n").alias("max_clicks_5s"), F.sum("b").alias("blocked_clicks")
    ).select("uid", "window_start", "clicks", F.lit(0).cast("bigint").alias("displays"),
             F.lit(0).cast("bigint").alias("distinct_ips"), "max_clicks_5s", "blocked_clicks")
    ip_part = c.select("uid", minute, "ip").distinct().groupBy("uid", "window_start").agg(
        F.count(F.lit(1)).alias("distinct_ips")
    ).select("uid", "window_start", F.lit(0).cast("bigint").alias("clicks"), F.lit(0).cast("bigint").alias("displays"),
             "distinct_ips", F.lit(0).cast("bigint").alias("max_clicks_5s"), F.lit(0).cast("bigint").alias("blocked_clicks"))
    display_part = displays.where(F.col("uid").isNotNull()).groupBy("uid", minute).agg(
        F.count(F.lit(1)).alias("displays")
    ).select("uid", "window_start", F.lit(0).cast("bigint").alias("clicks"), "displays",
             *[F.lit(0).cast("bigint").alias(n) for n in ("distinct_ips", "max_clicks_5s", "blocked_clicks")])
    parts = click_part.unionByName(ip_part).unionByName(display_part)
    return parts.groupBy("uid", "window_start").agg(
        F.sum("clicks").alias("clicks"), F.sum("displays").alias("displays"),
        F.sum("distinct_ips").alias("distinct_ips"), F.max("max_clicks_5s").alias("max_clicks_5s"),
        F.sum("blocked_clicks").alias("blocked_clicks"),
    )


# ---------------------------------------------------------------- the earlier two-stream design

@dataclass
class BothStreams:
    blocked_displays: DataFrame
    many_ip_displays: DataFrame
    pairs: DataFrame


def clean_both_streams(clicks: DataFrame, displays: DataFrame, blocklist: DataFrame,
                       tolerance: int = 2, max_ips: int = rules.MAX_IPS) -> BothStreams:
    """Clean clicks and displays, then keep clean clicks not stamped before a clean display.

    Displays get the blocked-address rule (fraud side logged only, as the design
    had it) and the many-IP rule on the raw display stream; the surviving first
    display of each user-minute is paired with the clean click of the same
    user, impression and minute, and the click is kept when
    ``click timestamp >= display timestamp - tolerance``.
    """
    clean = clean_clicks(clicks, blocklist, max_ips=max_ips)
    display_counts = rules.user_ip_counts(displays)
    clean_displays = rules.many_ips_clean(display_counts, max_ips).select(
        "uid", "impressionId", "window_start",
        F.col("seq").alias("display_seq"), F.col("timestamp").alias("display_timestamp"),
    )
    pairs = clean.join(clean_displays, ["uid", "impressionId", "window_start"])
    kept = pairs.where(F.col("timestamp") >= F.col("display_timestamp") - tolerance)
    return BothStreams(
        blocked_displays=rules.blocked_ip_fraud(displays, blocklist),
        many_ip_displays=rules.many_ips_fraud(display_counts, max_ips),
        pairs=kept.select(*EVENT_COLUMNS, "display_seq", "display_timestamp"),
    )
