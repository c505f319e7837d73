"""Ready-to-run jobs over a folder of tables.

Every function takes a ``SparkSession`` and the folder holding the tables
(``click_capture``, ``display_capture``, ``ad_topic_records`` and
``ip_blocklist``, one Parquet file or folder each) and returns a DataFrame.
Jobs that write outputs put them in a fresh run folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adquality import schema
from adquality.operators import approx, attribution, ctr, linking, profiling, quality, rules, stateful
from adquality.plans import cleaning, report, review, sinks
from adquality.schema import EVENT_COLUMNS
from adquality.session import checkpoint_root, run_folder, saved
from adquality.sources import captures, topics
from adquality.sources.impressions import stored_by_impression


def _clicks(spark: SparkSession, tables: str) -> DataFrame:
    return captures.read_capture(spark, tables, schema.CLICKS)


def _displays(spark: SparkSession, tables: str) -> DataFrame:
    return captures.read_capture(spark, tables, schema.DISPLAYS)


def _blocklist(spark: SparkSession, tables: str) -> DataFrame:
    return captures.read_blocklist(spark, tables, schema.BLOCKLIST)


def _records(spark: SparkSession, tables: str) -> DataFrame:
    return topics.read_topic_records(spark, tables, schema.TOPIC_RECORDS)


# ---------------------------------------------------------------- scans and decoding

def scan_capture(spark: SparkSession, tables: str) -> DataFrame:
    return captures.scan_capture(_clicks(spark, tables), _displays(spark, tables))


def first_events(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    return profiling.first_events(_clicks(spark, tables), n)


def decode_events(spark: SparkSession, tables: str) -> DataFrame:
    return topics.decode_events(_records(spark, tables))


def quarantine_topic_records(spark: SparkSession, tables: str) -> DataFrame:
    """Failed records with their reason, written to a quarantine table and read back."""
    out = f"{run_folder(spark, 'quarantine')}/quarantine"
    topics.quarantine_records(_records(spark, tables)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(*topics.QUARANTINE_COLUMNS)


def decode_envelope(spark: SparkSession, tables: str) -> DataFrame:
    return topics.decode_envelope(_records(spark, tables))


# ---------------------------------------------------------------- rule chain

def blocked_ip_fraud(spark: SparkSession, tables: str) -> DataFrame:
    return rules.blocked_ip_fraud(_clicks(spark, tables), _blocklist(spark, tables))


def blocked_ip_clean(spark: SparkSession, tables: str) -> DataFrame:
    return rules.blocked_ip_clean(_clicks(spark, tables), _blocklist(spark, tables))


def blocked_ip_displays(spark: SparkSession, tables: str) -> DataFrame:
    return rules.blocked_ip_fraud(_displays(spark, tables), _blocklist(spark, tables))


BURST_COUNT_COLUMNS = ["uid", "window_start", "n_clicks", *[c for c in EVENT_COLUMNS if c != "uid"]]
IP_COUNT_COLUMNS = ["uid", "window_start", "n_ips", *[c for c in EVENT_COLUMNS if c != "uid"]]


def _burst_counts(spark: SparkSession, tables: str) -> DataFrame:
    return rules.burst_counts(blocked_ip_clean(spark, tables))


def burst_counts(spark: SparkSession, tables: str) -> DataFrame:
    return _burst_counts(spark, tables).select(*BURST_COUNT_COLUMNS)


def burst_fraud(spark: SparkSession, tables: str) -> DataFrame:
    return rules.burst_fraud(_burst_counts(spark, tables)).select(*BURST_COUNT_COLUMNS)


def burst_clean(spark: SparkSession, tables: str) -> DataFrame:
    return rules.burst_clean(_burst_counts(spark, tables)).select(*EVENT_COLUMNS, "window_start", "n_clicks")


def _burst_survivors(spark: SparkSession, tables: str) -> DataFrame:
    return rules.burst_clean(_burst_counts(spark, tables)).select(*EVENT_COLUMNS)


def user_ip_dedup(spark: SparkSession, tables: str) -> DataFrame:
    out = rules.user_ip_dedup(_burst_survivors(spark, tables))
    return out.select("uid", "ip", "window_start", "n_events", "seq", "eventType", "timestamp", "impressionId")


def user_ip_counts(spark: SparkSession, tables: str) -> DataFrame:
    return rules.user_ip_counts(_burst_survivors(spark, tables)).select(*IP_COUNT_COLUMNS)


def many_ips_fraud(spark: SparkSession, tables: str) -> DataFrame:
    return rules.many_ips_fraud(user_ip_counts(spark, tables))


def many_ips_clean(spark: SparkSession, tables: str) -> DataFrame:
    return rules.many_ips_clean(user_ip_counts(spark, tables))


def many_ips_displays(spark: SparkSession, tables: str) -> DataFrame:
    return rules.many_ips_fraud(rules.user_ip_counts(_displays(spark, tables))).select(*IP_COUNT_COLUMNS)


def clean_clicks(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.clean_clicks(_clicks(spark, tables), _blocklist(spark, tables))


def clean_clicks_lossless(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.clean_clicks_lossless(_clicks(spark, tables), _blocklist(spark, tables))


def burst_sliding(spark: SparkSession, tables: str) -> DataFrame:
    return rules.burst_sliding(blocked_ip_clean(spark, tables))


def blocked_users(spark: SparkSession, tables: str) -> DataFrame:
    clicks = _clicks(spark, tables)
    return profiling.without_users(clicks, profiling.heavy_users(profiling.clicks_per_user(clicks)))


def ip_overflow(spark: SparkSession, tables: str) -> DataFrame:
    return stateful.ip_overflow(_clicks(spark, tables))


# ---------------------------------------------------------------- CTR

def clicks_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    return ctr.counts_per_minute(_clicks(spark, tables), "clicks")


def displays_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    return ctr.counts_per_minute(_displays(spark, tables), "displays")


def ctr_by_user(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.ctr_by_user(_clicks(spark, tables), _displays(spark, tables))


def ctr_cleaned(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.ctr_cleaned(_clicks(spark, tables), _displays(spark, tables), _blocklist(spark, tables))


def ctr_before_after(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.ctr_before_after(_clicks(spark, tables), _displays(spark, tables), _blocklist(spark, tables))


def ctr_cleaned_lossless(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.ctr_cleaned_lossless(_clicks(spark, tables), _displays(spark, tables), _blocklist(spark, tables))


def ctr_by_ip(spark: SparkSession, tables: str) -> DataFrame:
    return ctr.ctr_by_key(_clicks(spark, tables), _displays(spark, tables), ["ip"])


def ctr_by_impression(spark: SparkSession, tables: str) -> DataFrame:
    """CTR per impression id and minute: impressions clicked more often than shown stand out."""
    return ctr.ctr_by_key(_clicks(spark, tables), _displays(spark, tables), ["impressionId"])


def ctr_by_minute(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.ctr_by_minute(_clicks(spark, tables), _displays(spark, tables), _blocklist(spark, tables))


def ctr_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    stages = cleaning.ctr_raw_and_cleaned(_clicks(spark, tables), _displays(spark, tables), _blocklist(spark, tables))
    return approx.ctr_quantiles_approx(stages, cleaning.STAGES)


# ---------------------------------------------------------------- verdicts and monitoring

def fraud_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.fraud_verdicts(_clicks(spark, tables), _blocklist(spark, tables))


def rule_overlap(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.rule_overlap(fraud_verdicts(spark, tables))


def rule_hits_by_minute(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.rule_hits_by_minute(fraud_verdicts(spark, tables), _displays(spark, tables))


def user_minute_profile(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.user_minute_profile(_clicks(spark, tables), _displays(spark, tables), _blocklist(spark, tables))


def click_trace(spark: SparkSession, tables: str) -> DataFrame:
    return review.click_trace(_clicks(spark, tables), _blocklist(spark, tables))


def ip_overflow_by_minute(spark: SparkSession, tables: str) -> DataFrame:
    return review.ip_overflow_by_minute(_clicks(spark, tables))


def ctr_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Corrections of the live CTR once late events count, also put into the table of live CTR."""
    clicks, displays = _clicks(spark, tables), _displays(spark, tables)
    table = f"{run_folder(spark, 'ctr_restatement')}/live_ctr"
    in_time = cleaning.ctr_by_user(quality.events_in_time(clicks), quality.events_in_time(displays))
    sinks.write_ctr_table(in_time, table)
    corrections = saved(review.restated_ctr(sinks.read_ctr_table(spark, table, in_time), cleaning.ctr_by_user(clicks, displays)), "ctr_corrections")
    sinks.upsert_ctr(spark, table, corrections)
    return corrections


# ---------------------------------------------------------------- clicks and displays

def _billed(clicks: DataFrame, displays: DataFrame, blocklist: DataFrame) -> DataFrame:
    clean = cleaning.clean_clicks_lossless(clicks.dropDuplicates(["seq"]), blocklist)
    return saved(attribution.billable_clicks(clean, displays), "billable_clicks")


def billable_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Clean clicks to charge for, each impression once, written as a table and read back."""
    return _billed(_clicks(spark, tables), _displays(spark, tables), _blocklist(spark, tables))


def billing_adjustments(spark: SparkSession, tables: str) -> DataFrame:
    """Refunds and late charges once the heavy addresses count as blocked, written as a table and read back."""
    listed, refreshed = _blocklist(spark, tables), refresh_blocklist(spark, tables)
    clicks, displays = attribution.events_to_bill_again(
        _clicks(spark, tables), _displays(spark, tables), refreshed.join(listed, "ip", "left_anti")
    )
    before, after = (_billed(clicks, displays, blocklist) for blocklist in (listed, refreshed))
    return saved(attribution.billing_adjustments(before, after), "billing_adjustments")


def click_display_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return attribution.click_display_pairs(_clicks(spark, tables), _displays(spark, tables))


def _early_split(spark: SparkSession, tables: str):
    return attribution.early_click_split(attribution.windowed_pairs(_clicks(spark, tables), _displays(spark, tables)))


def early_click_fraud(spark: SparkSession, tables: str) -> DataFrame:
    return _early_split(spark, tables)[0]


def early_click_clean(spark: SparkSession, tables: str) -> DataFrame:
    return _early_split(spark, tables)[1]


def click_display_left_join(spark: SparkSession, tables: str) -> DataFrame:
    return attribution.click_display_left_join(_clicks(spark, tables), _displays(spark, tables))


def unbacked_clicks(spark: SparkSession, tables: str) -> DataFrame:
    return attribution.unbacked_clicks(click_display_left_join(spark, tables))


def unbacked_click_span(spark: SparkSession, tables: str) -> DataFrame:
    return attribution.unbacked_click_span(unbacked_clicks(spark, tables))


def impression_history(spark: SparkSession, tables: str) -> DataFrame:
    """What became of each impression, from captures stored by user and impression."""
    stored = [stored_by_impression(events) for events in (_clicks(spark, tables), _displays(spark, tables))]
    return attribution.impression_history(*stored)


def click_lag_distribution(spark: SparkSession, tables: str) -> DataFrame:
    return attribution.click_lag_distribution(_clicks(spark, tables), _displays(spark, tables))


def clean_both_streams(spark: SparkSession, tables: str) -> DataFrame:
    """Final clean click-display pairs; the display fraud outputs are written alongside."""
    result = cleaning.clean_both_streams(_clicks(spark, tables), _displays(spark, tables), _blocklist(spark, tables))
    out = run_folder(spark, "clean_both_streams")
    result.blocked_displays.write.parquet(f"{out}/blocked_ip_displays")
    result.many_ip_displays.write.parquet(f"{out}/many_ips_displays")
    return result.pairs


# ---------------------------------------------------------------- profiles

def ips_per_user(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.ips_per_user(_clicks(spark, tables))


def users_over_ip_limit(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.users_over_ip_limit(ips_per_user(spark, tables))


def bucket_bursts(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.bucket_bursts(_clicks(spark, tables))


def clicks_per_ip(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.clicks_per_ip(_clicks(spark, tables))


def heavy_ips(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.heavy_ips(clicks_per_ip(spark, tables))


def clicks_per_user(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.clicks_per_user(_clicks(spark, tables))


def heavy_users(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.heavy_users(clicks_per_user(spark, tables))


def count_distributions(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.count_distributions(_clicks(spark, tables))


def capture_span(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.capture_span(_clicks(spark, tables), _displays(spark, tables))


def global_ctr(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.global_ctr(_clicks(spark, tables), _displays(spark, tables))


def users_per_ip(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.users_per_ip(_clicks(spark, tables), _displays(spark, tables))


def linked_users(spark: SparkSession, tables: str) -> DataFrame:
    return linking.linked_users(_clicks(spark, tables), _displays(spark, tables), _blocklist(spark, tables))


def blocklist_hits_by_source(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.blocklist_hits_by_source(_clicks(spark, tables), _displays(spark, tables), _blocklist(spark, tables))


def burst_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.burst_threshold_sweep(blocked_ip_clean(spark, tables))


def ip_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    return profiling.ip_threshold_sweep(_clicks(spark, tables))


def offline_capture_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The analysis report, written as one table and read back."""
    out = f"{run_folder(spark, 'offline_capture_profile')}/report"
    report.offline_capture_profile(_clicks(spark, tables), _displays(spark, tables)).write.parquet(out)
    return spark.read.parquet(out)


def approx_distinct_ips(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_distinct_ips(_clicks(spark, tables))


def heavy_hitter_ips(spark: SparkSession, tables: str) -> DataFrame:
    return approx.heavy_hitter_ips(_clicks(spark, tables))


def approx_active_users(spark: SparkSession, tables: str) -> DataFrame:
    return approx.approx_active_users(_clicks(spark, tables), _displays(spark, tables))


# ---------------------------------------------------------------- quality

def _both(spark: SparkSession, tables: str):
    return (("click", _clicks(spark, tables)), ("display", _displays(spark, tables)))


def dedupe_capture(spark: SparkSession, tables: str) -> DataFrame:
    """Both captures without replayed and resent copies, written as tables by role."""
    out = f"{run_folder(spark, 'dedupe_capture')}/events"
    parts = [quality.dedupe_events(df).select(F.lit(role).alias("role"), *EVENT_COLUMNS) for role, df in _both(spark, tables)]
    both = parts[0].unionByName(parts[1])
    both.write.partitionBy("role").parquet(out)
    return spark.read.schema(both.schema).parquet(out).select("role", *EVENT_COLUMNS)


def late_events(spark: SparkSession, tables: str) -> DataFrame:
    parts = [quality.late_events(df).select(F.lit(role).alias("role"), "*") for role, df in _both(spark, tables)]
    return parts[0].unionByName(parts[1])


def capture_quality(spark: SparkSession, tables: str) -> DataFrame:
    parts = [quality.capture_quality(df, role) for role, df in _both(spark, tables)]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- sinks

def sink_fraud_text(spark: SparkSession, tables: str) -> DataFrame:
    """Fraud events of the three click rules, written as text logs, one per detector, and read back."""
    chain = cleaning.clean_click_chain(_clicks(spark, tables), _blocklist(spark, tables))
    out = f"{checkpoint_root(spark).rstrip('/')}/adquality/frauds"
    sinks.write_fraud_text({"blocked_ip": chain.blocked, "too_many_clicks": chain.bursts,
                            "too_many_ips": chain.many_ips}, out)
    return sinks.read_fraud_text(spark, out)


def sink_ctr_text(spark: SparkSession, tables: str) -> DataFrame:
    """Raw and cleaned CTR written as bare text lines, one output per stage, and read back."""
    stages = cleaning.ctr_raw_and_cleaned(_clicks(spark, tables), _displays(spark, tables), _blocklist(spark, tables))
    out = f"{run_folder(spark, 'sink_ctr_text')}/ctr"
    sinks.write_ctr_text(stages, out)
    return sinks.read_ctr_text(spark, out)


def refresh_blocklist(spark: SparkSession, tables: str) -> DataFrame:
    """Heavy click addresses merged into a working copy of the blocklist table."""
    table = f"{run_folder(spark, 'refresh_blocklist')}/ip_blocklist"
    _blocklist(spark, tables).write.parquet(table)
    heavy = profiling.heavy_ips(profiling.clicks_per_ip(_clicks(spark, tables)))
    sinks.upsert_blocklist(spark, table, heavy)
    return spark.read.schema(schema.BLOCKLIST_SCHEMA).parquet(table)
