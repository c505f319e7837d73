"""Hand-built boundary cases of the click rules and the CTR they feed.

All ids and addresses below are made up for the tests. Every user except
``orphan`` has displays at seconds 0, 15, 30 and 45 of one minute.
"""

import pytest
from pyspark.sql import functions as F

from adquality.operators import rules
from adquality.operators.ctr import ctr_by_key
from adquality.plans import cleaning
from tests.helpers import T0, blocklist, events

BLOCKED_IP = "192.0.2.99"
CLICKS = {
    "ok": [(1, "10.0.0.1"), (20, "10.0.0.1")],
    "pair": [(0, "10.0.0.1"), (4, "10.0.0.1")],
    "burst": [(0, "10.0.0.1"), (1, "10.0.0.1"), (4, "10.0.0.1")],
    "edge": [(3, "10.0.0.1"), (4, "10.0.0.1"), (5, "10.0.0.1")],
    "ip3": [(0, "10.0.0.1"), (10, "10.0.0.2"), (40, "10.0.0.3")],
    "ip4": [(0, "10.0.0.1"), (10, "10.0.0.2"), (40, "10.0.0.3"), (50, "10.0.0.4")],
    "blocked": [(7, BLOCKED_IP)],
    "orphan": [(9, "10.0.0.1")],
}
DISPLAY_USERS = ["ok", "pair", "burst", "edge", "ip3", "ip4", "blocked", "idle"]
RAW = {"ok": 0.5, "pair": 0.5, "burst": 0.75, "edge": 0.75, "ip3": 0.75, "ip4": 1.0, "blocked": 0.25}
CLEANED = {"ok": 0.25, "pair": 0.25, "edge": 0.25, "ip3": 0.25}
LOSSLESS = {"ok": 0.5, "pair": 0.5, "edge": 0.75, "ip3": 0.75}


@pytest.fixture(scope="module")
def frames(spark):
    clicks = events(spark, [(u, t, ip, f"imp-{u}") for u, rows in CLICKS.items() for t, ip in rows])
    displays = events(spark, [(u, t, "10.0.0.1", f"imp-{u}") for u in DISPLAY_USERS for t in (0, 15, 30, 45)], "display")
    return clicks, displays, blocklist(spark, [BLOCKED_IP, BLOCKED_IP])


def _ctr(df):
    return {r["uid"]: r["ctr"] for r in df.collect()}


def test_raw_ctr(frames):
    clicks, displays, _ = frames
    assert _ctr(cleaning.ctr_by_user(clicks, displays)) == RAW


def test_cleaned_ctr_collapses_windows(frames):
    assert _ctr(cleaning.ctr_cleaned(*frames)) == CLEANED


def test_lossless_ctr_keeps_clean_clicks(frames):
    assert _ctr(cleaning.ctr_cleaned_lossless(*frames)) == LOSSLESS


def test_window_end_is_exclusive(frames):
    clicks, _, bl = frames
    counts = rules.burst_counts(rules.blocked_ip_clean(clicks, bl)).where(F.col("uid") == "edge")
    assert sorted((r["window_start"] - T0, r["n_clicks"]) for r in counts.collect()) == [(0, 2), (5, 1)]


def test_burst_keeps_first_click(frames):
    clicks, _, bl = frames
    fraud = rules.burst_fraud(rules.burst_counts(rules.blocked_ip_clean(clicks, bl))).collect()
    assert [(r["uid"], r["timestamp"] - T0, r["n_clicks"]) for r in fraud] == [("burst", 0, 3)]


def test_many_ips_allows_three(frames):
    clicks, _, bl = frames
    chain = cleaning.clean_click_chain(clicks, bl)
    assert [r["uid"] for r in chain.many_ips.collect()] == ["ip4"]
    assert {r["uid"] for r in chain.clean.collect()} == {"ok", "pair", "edge", "ip3", "orphan"}


def test_blocklist_repeats_do_not_repeat_rows(frames):
    clicks, _, bl = frames
    assert [r["uid"] for r in rules.blocked_ip_fraud(clicks, bl).collect()] == ["blocked"]


def test_null_ip_is_never_blocked(spark):
    clicks = events(spark, [("u", 0, None, "i"), ("u", 1, BLOCKED_IP, "i"), ("u", 2, " " + BLOCKED_IP, "i")])
    bl = blocklist(spark, [BLOCKED_IP])
    clean = rules.blocked_ip_clean(clicks, bl).collect()
    assert sorted(r["timestamp"] - T0 for r in clean) == [0, 2]


def test_null_ip_counts_as_one_address(spark):
    clicks = events(spark, [("u", 0, None, "i"), ("u", 10, "a", "i"), ("u", 20, "b", "i"), ("u", 30, None, "i")])
    counts = rules.user_ip_counts(clicks).collect()
    assert [r["n_ips"] for r in counts] == [3]


def test_first_event_breaks_time_ties_by_seq(spark):
    clicks = events(spark, [("u", 0, "b", "second"), ("u", 0, "a", "first")])
    clicks = clicks.withColumn("seq", F.when(F.col("impressionId") == "first", 0).otherwise(1).cast("long"))
    row = rules.burst_counts(clicks).first()
    assert (row["impressionId"], row["n_clicks"]) == ("first", 2)


def test_ctr_by_ip(frames):
    clicks, displays, _ = frames
    rows = {(r["ip"], r["clicks"], r["displays"]) for r in ctr_by_key(clicks, displays, ["ip"]).collect()}
    assert ("10.0.0.1", 2 + 2 + 3 + 3 + 1 + 1 + 1, 32) in rows
