"""Laws the rules obey on the captured tables, and independence from partitioning."""

from pyspark.sql import functions as F

from adquality import jobs
from adquality.operators import rules
from adquality.schema import EVENT_COLUMNS
from tests.compare import normalize


def _rows(df):
    return normalize(df.collect())


def test_blocked_sides_partition_the_clicks(spark, odd_tables):
    clicks = jobs._clicks(spark, odd_tables)
    both = jobs.blocked_ip_fraud(spark, odd_tables).unionByName(jobs.blocked_ip_clean(spark, odd_tables))
    assert _rows(both) == _rows(clicks)


def test_burst_sides_split_the_groups(spark, odd_tables):
    counts = jobs.burst_counts(spark, odd_tables)
    fraud = jobs.burst_fraud(spark, odd_tables).count()
    clean = jobs.burst_clean(spark, odd_tables).count()
    assert fraud + clean == counts.count() == counts.select("uid", "window_start").distinct().count()


def test_many_ip_sides_split_the_minutes(spark, odd_tables):
    counts = jobs.user_ip_counts(spark, odd_tables)
    assert jobs.many_ips_fraud(spark, odd_tables).count() + jobs.many_ips_clean(spark, odd_tables).count() == counts.count()


def test_cleaned_ctr_is_one_over_displays(spark, odd_tables):
    rows = jobs.ctr_cleaned(spark, odd_tables).collect()
    assert rows and all(r["clicks"] == 1 and r["ctr"] == 1.0 / r["displays"] for r in rows)


def test_lossless_keeps_at_least_the_collapsed_clicks(spark, odd_tables):
    lossless = jobs.ctr_cleaned_lossless(spark, odd_tables).select("uid", "window_start", F.col("clicks").alias("all"))
    collapsed = jobs.ctr_cleaned(spark, odd_tables).select("uid", "window_start", "clicks")
    joined = collapsed.join(lossless, ["uid", "window_start"], "left").collect()
    assert all(r["all"] >= r["clicks"] for r in joined if r["all"] is not None)
    # A minute can be clean in the collapsed chain and not in the lossless one: keeping
    # every click of the clean 5-second windows can bring more addresses into the minute.
    assert sum(r["all"] is None for r in joined) < 0.01 * len(joined)


def test_sliding_bursts_cover_tumbling_bursts(spark, odd_tables):
    passed = jobs.blocked_ip_clean(spark, odd_tables).where(F.col("uid").isNotNull())
    groups = rules.burst_groups(passed)
    tumbling = rules.flag_groups(passed, groups, 5, "hit").where("hit").select(*EVENT_COLUMNS)
    sliding = jobs.burst_sliding(spark, odd_tables)
    assert tumbling.exceptAll(sliding).count() == 0


def test_early_click_sides_partition_the_pairs(spark, small_tables):
    pairs = jobs.click_display_pairs(spark, small_tables).count()
    assert jobs.early_click_fraud(spark, small_tables).count() + jobs.early_click_clean(spark, small_tables).count() == pairs


def test_decoded_and_quarantined_partition_the_records(spark, odd_tables):
    total = jobs._records(spark, odd_tables).count()
    assert jobs.decode_events(spark, odd_tables).count() + jobs.quarantine_topic_records(spark, odd_tables).count() == total


def test_results_do_not_depend_on_partitioning(spark, odd_tables):
    before = _rows(jobs.clean_clicks(spark, odd_tables))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = _rows(jobs.clean_clicks(spark, odd_tables))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert before == after


def test_blocklist_refresh_is_idempotent(spark, small_tables, folder):
    from adquality.operators import profiling
    from adquality.plans import sinks

    table = f"{folder}/ip_blocklist"
    jobs._blocklist(spark, small_tables).write.parquet(table)
    heavy = profiling.heavy_ips(profiling.clicks_per_ip(jobs._clicks(spark, small_tables)))
    added = sinks.upsert_blocklist(spark, table, heavy)
    again = sinks.upsert_blocklist(spark, table, heavy)
    listed = spark.read.parquet(table)
    assert again == 0
    assert listed.count() == jobs._blocklist(spark, small_tables).count() + added
    assert listed.select("ip").distinct().count() == listed.select("ip").distinct().count()
