"""Streaming jobs equal their batch form, also when the input arrives in several batches and the job restarts."""

import os

from pyspark.sql import functions as F

from adquality import jobs
from adquality.operators import rules
from adquality.plans import cleaning
from adquality.schema import CAPTURE_SCHEMA, CLICKS
from adquality.streaming import jobs as streams
from adquality.streaming.replay import Replay, event_sentinel
from adquality.streaming.sources import with_event_time
from tests.compare import normalize
from tests.helpers import events, write_tables


def _stage_in_chunks(spark, tables, name, folder, chunks=4):
    """Copies a capture into ``chunks`` files of consecutive seq ranges, in arrival order."""
    table = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    lo, hi = table.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // chunks + 1
    for i in range(chunks):
        part = table.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        part.coalesce(1).write.parquet(f"{folder}/{name}/chunk={i}")
    return f"{folder}/{name}"


def test_main_job_survives_restarts(spark, small_tables, folder):
    clicks_dir = _stage_in_chunks(spark, small_tables, "click_capture", folder)
    displays_dir = _stage_in_chunks(spark, small_tables, "display_capture", folder)
    replay = Replay(spark, "restart_test", max_files_per_trigger=1)

    def source(name, path, event_type):
        # The staged chunks sit in sub-folders, read recursively.
        raw = spark.readStream.schema(CAPTURE_SCHEMA).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(path)
        control = replay.path("control", name)
        os.makedirs(control, exist_ok=True)
        replay._controls[name] = (control, event_sentinel(spark, CAPTURE_SCHEMA, event_type))
        ctl = spark.readStream.schema(CAPTURE_SCHEMA).option("recursiveFileLookup", "true").parquet(control)
        return with_event_time(raw.unionByName(ctl), "15 minutes")

    clicks = source("clicks", clicks_dir, "click")
    displays = source("displays", displays_dir, "display")
    streams._click_job(replay, clicks, displays, jobs._blocklist(spark, small_tables))
    first = replay.run()
    assert len({p["batchId"] for p in first}) >= 4
    replay.close()
    got = normalize(streams._both_stages(replay).collect())
    c, d, b = jobs._clicks(spark, small_tables), jobs._displays(spark, small_tables), jobs._blocklist(spark, small_tables)
    raw = cleaning.ctr_by_user(c, d).select(F.lit("raw").alias("stage"), "*")
    cleaned = cleaning.ctr_cleaned(c, d, b).select(F.lit("cleaned").alias("stage"), "*")
    assert got == normalize(raw.unionByName(cleaned).collect())
    frauds = replay.read("frauds")
    assert frauds.where(F.col("detector") == "blocked_ip").count() == jobs.blocked_ip_fraud(spark, small_tables).count()


def test_burst_stream_equals_batch(spark, small_tables):
    got = streams.stream_burst_fraud(spark, small_tables)
    assert normalize(got.collect()) == normalize(jobs.burst_fraud(spark, small_tables).collect())


def test_early_clicks_take_one_join_with_its_state_on_disk(spark, folder, monkeypatch):
    clicks = events(spark, [("u", 0, "p", "i"), ("u", 4, "p", "i"), ("v", 1, "p", "j"), (None, 1, "p", "i")])
    displays = events(spark, [("u", 3, "p", "i"), ("v", 7, "p", "j"), (None, 1, "p", "i")], "display")
    write_tables(folder, clicks, displays)
    runs, run = [], Replay.run

    def kept(replay):
        runs.append((replay, run(replay)))
        return runs[-1][1]

    monkeypatch.setattr(Replay, "run", kept)
    early = streams.stream_early_click(spark, folder)
    assert [(r.seq, r.display_seq) for r in early.collect()] == [(0, 0)]
    (replay, progress), = runs
    assert [(r.seq, r.display_seq) for r in replay.read("clean").collect()] == [(1, 0)]
    joins = [(p["name"], one["customMetrics"]) for p in progress for one in p["stateOperators"]]
    assert len({name for name, _ in joins}) == 1
    assert all(any(metric.startswith("rocksdb") for metric in metrics) for _, metrics in joins)


def test_a_clock_in_the_future_does_not_silence_the_rules(spark, folder):
    """A made-up click from a far year arrives one batch before a burst."""
    path = f"{folder}/{CLICKS}.parquet"
    for batch, rows in enumerate([[("odd", 3_000_000_000, "p", "i")], [("u", t, "p", "i") for t in range(3)]]):
        events(spark, rows).coalesce(1).write.parquet(f"{path}/batch={batch}")
    replay = Replay(spark, "clock_test", max_files_per_trigger=1)
    clicks = streams._capture(replay, folder, CLICKS, "click", "15 minutes")
    replay.output("bursts", rules.burst_fraud(rules.burst_counts(clicks)).select("uid"))
    replay.replay()
    assert [r.uid for r in replay.read("bursts").collect()] == ["u"]
    assert [r.uid for r in replay.read(f"{CLICKS}_ahead_of_clock", schema=CAPTURE_SCHEMA).collect()] == ["odd"]


def test_late_drop_reports_every_row(spark, small_tables):
    rows = {r["role"]: r for r in streams.stream_late_drop(spark, small_tables, chunks=8).collect()}
    clicks = jobs._clicks(spark, small_tables).count()
    r = rows["click"]
    assert r["input_rows"] == clicks
    assert r["dropped_rows"] + r["counted_rows"] == clicks
