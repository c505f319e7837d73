"""Reviews of the rules and of published figures: where clicks leave the chain, how two rules compare, what late events change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adquality.functions.columns import tumble_start
from adquality.operators import rules, stateful
from adquality.schema import EVENT_COLUMNS

KEPT_FIELDS = [name for name in EVENT_COLUMNS if name != "uid"]


def _kept(groups: DataFrame, seconds: int, count: str, suffix: str) -> DataFrame:
    """A windowed rule's groups, with the click that each one keeps as a struct."""
    return groups.select(
        "uid", tumble_start("timestamp", seconds).alias(f"_window{suffix}"), count,
        F.struct(*KEPT_FIELDS).alias(f"_kept{suffix}"),
    )


def click_trace(clicks: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Every click row with the step of the cleaning chain that removed it, or ``clean``.

    ``blocked_ip``, ``burst`` and ``many_ips`` are fraud verdicts; ``no_user`` clicks
    have no uid; ``burst_merged`` and ``minute_merged`` clicks were legitimate, but
    their window keeps another click. Identical copies are counted first, so the
    chain keeps at most one of them.
    """
    bursts = rules.burst_counts(rules.blocked_ip_clean(clicks, blocklist))
    minutes = rules.user_ip_counts(rules.burst_clean(bursts).select(*EVENT_COLUMNS))
    rows = rules.flag_blocked(clicks.groupBy(*EVENT_COLUMNS).agg(F.count("*").alias("_copies")), blocklist, "_blocked")
    rows = rows.withColumns({
        "_window5": tumble_start("timestamp", rules.BURST_WINDOW_SECONDS),
        "_window60": tumble_start("timestamp", rules.IP_WINDOW_SECONDS),
    })
    rows = rows.join(_kept(bursts, rules.BURST_WINDOW_SECONDS, "n_clicks", "5"), ["uid", "_window5"], "left")
    rows = rows.join(_kept(minutes, rules.IP_WINDOW_SECONDS, "n_ips", "60"), ["uid", "_window60"], "left")
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    itself = F.struct(*KEPT_FIELDS)
    outcome = (
        F.when(F.col("_blocked"), "blocked_ip")
        .when(F.col("uid").isNull(), "no_user")
        .when(F.col("n_clicks") >= rules.BURST_MIN_CLICKS, "burst")
        .when((F.col("_copy") > 1) | ~itself.eqNullSafe(F.col("_kept5")), "burst_merged")
        .when(F.col("n_ips") > rules.MAX_IPS, "many_ips")
        .when(itself.eqNullSafe(F.col("_kept60")), "clean")
        .otherwise("minute_merged")
    )
    return rows.select(*EVENT_COLUMNS, outcome.alias("outcome"))


def ip_overflow_by_minute(clicks: DataFrame) -> DataFrame:
    """Per minute, the clicks and users flagged by the stateful address rule and by the minute-window one."""
    overflow = stateful.ip_overflow(clicks).select("uid", "timestamp", F.lit(1).alias("_overflow"), F.lit(0).alias("_many"))
    many = rules.flag_groups(clicks, rules.many_ip_groups(clicks), rules.IP_WINDOW_SECONDS, "_flag").where("_flag")
    flagged = overflow.unionByName(many.select("uid", "timestamp", F.lit(0).alias("_overflow"), F.lit(1).alias("_many")))
    users = flagged.groupBy("uid", tumble_start("timestamp", 60).alias("window_start")).agg(
        F.sum("_overflow").alias("o"), F.sum("_many").alias("m")
    )
    return users.groupBy("window_start").agg(
        F.sum("o").alias("overflow_clicks"), F.count_if(F.col("o") > 0).alias("overflow_users"),
        F.sum("m").alias("many_ips_clicks"), F.count_if(F.col("m") > 0).alias("many_ips_users"),
        F.count_if((F.col("o") > 0) & (F.col("m") > 0)).alias("both_users"),
    )


def restated_ctr(live: DataFrame, full: DataFrame) -> DataFrame:
    """User-minutes of ``full`` CTR whose counts ``live`` CTR lacks or holds differently, with both figures."""
    figures = ["clicks", "displays", "ctr"]
    before = live.select("uid", "window_start", *[F.col(name).alias(f"live_{name}") for name in figures])
    both = full.join(before, ["uid", "window_start"], "left")
    same = F.col("clicks").eqNullSafe(F.col("live_clicks")) & F.col("displays").eqNullSafe(F.col("live_displays"))
    return both.where(~same).select("uid", "window_start", *[f"live_{name}" for name in figures], *figures)
