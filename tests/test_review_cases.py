"""Hand-made cases: where clicks leave the chain, charged clicks, linked users and corrected CTR."""

from adquality import jobs
from adquality.operators import linking
from adquality.plans import cleaning, review, sinks
from adquality.session import saved
from tests.compare import normalize
from tests.helpers import blocklist, events


def test_each_click_leaves_at_one_step(spark):
    clicks = events(spark, [
        ("a", 0, "x", "i"), ("a", 1, "x", "i"),  # one window of two clicks keeps the first
        ("a", 7, "x", "i"),  # the minute keeps the first click too
        ("b", 0, "x", "i"), ("b", 1, "x", "i"), ("b", 4, "x", "i"), ("b", 5, "x", "i"),
        ("c", 0, "1", "i"), ("c", 10, "2", "i"), ("c", 20, "3", "i"), ("c", 30, None, "i"),
        (None, 0, "x", "i"), (None, 0, "bad", "i"), ("d", 0, "bad", "i"),
    ])
    clicks = clicks.union(clicks.where("seq = 2"))
    found = [row.outcome for row in review.click_trace(clicks, blocklist(spark, ["bad"])).orderBy("seq", "outcome").collect()]
    assert found == [
        "clean", "burst_merged", "burst_merged", "minute_merged", "burst", "burst", "burst", "clean",
        "many_ips", "many_ips", "many_ips", "many_ips", "no_user", "blocked_ip", "blocked_ip",
    ]


def test_users_are_linked_through_others(spark):
    # A chain of 40 users, each sharing an address with the next, and one apart.
    chain = [(f"u{at:02d}", 0, f"ip{at + step}", "i") for at in range(40) for step in (0, 1)]
    clicks = events(spark, [*chain, ("z", 0, "alone", "i"), (None, 0, "alone", "i"), ("n", 0, None, "i")])
    rows = linking.linked_users(clicks, clicks.limit(0), blocklist(spark, ["ip40"])).collect()
    groups = {row.uid: tuple(row)[1:] for row in rows}
    assert groups.pop("z") == ("z", 1, 1, False)
    assert len(groups) == 40 and set(groups.values()) == {("u00", 40, 41, True)}


def test_corrections_turn_live_ctr_into_full_ctr(spark, small_tables, folder):
    clicks, displays = jobs._clicks(spark, small_tables), jobs._displays(spark, small_tables)
    full = cleaning.ctr_by_user(clicks, displays)
    sinks.write_ctr_table(cleaning.ctr_by_user(clicks.where("seq % 3 > 0"), displays.where("seq % 5 > 0")), f"{folder}/ctr")
    corrections = saved(review.restated_ctr(spark.read.parquet(f"{folder}/ctr"), full), "test")
    assert corrections.count()
    for _ in range(2):
        sinks.upsert_ctr(spark, f"{folder}/ctr", corrections)
        table = spark.read.parquet(f"{folder}/ctr").select(*full.columns)
        assert normalize(table.collect()) == normalize(full.collect())
