"""Text sinks round-trip, CTR outputs refuse to overwrite, and plans push down, broadcast and stay in the JVM."""

import pytest
from pyspark.sql import functions as F

from adquality import jobs
from adquality.functions.columns import event_line
from adquality.functions.text import double_text
from adquality.plans import sinks
from tests.helpers import T0, events


def test_event_line_round_trip(spark):
    df = events(spark, [("u1", 7, None, "imp-1"), ("u,2", 8, "10.0.0.1", None)])
    lines = [r[0] for r in df.select(event_line()).collect()]
    assert lines == [f"Event(click,u1,{T0 + 7},null,imp-1)", f"Event(click,u,2,{T0 + 8},10.0.0.1,null)"]


def test_double_text_matches_jvm_format(spark):
    df = spark.createDataFrame([(1.0,), (1 / 3,), (1e-4,), (0.0526315789473684,)], "ctr double")
    assert [r[0] for r in df.select(double_text("ctr")).collect()] == ["1.0", "0.3333333333333333", "1.0E-4", "0.0526315789473684"]


def test_ctr_text_fails_when_output_exists(spark, small_tables, folder):
    ctr = jobs.ctr_by_user(spark, small_tables).select(F.lit("raw").alias("stage"), "*")
    out = f"{folder}/ctr"
    sinks.write_ctr_text(ctr, out)
    back = sinks.read_ctr_text(spark, out)
    assert sorted(float(r["line"]) for r in back.collect()) == sorted(r["ctr"] for r in ctr.collect())
    with pytest.raises(Exception):
        sinks.write_ctr_text(ctr, out)


def test_fraud_text_replaces_its_output(spark, small_tables, folder):
    fraud = jobs.blocked_ip_fraud(spark, small_tables)
    sinks.write_fraud_text({"blocked_ip": fraud}, folder)
    sinks.write_fraud_text({"blocked_ip": fraud}, folder)
    assert sinks.read_fraud_text(spark, folder).count() == fraud.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_blocklist_is_broadcast(spark, small_tables):
    plan = _plan(jobs.blocked_ip_clean(spark, small_tables))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_filters_and_columns_reach_the_scan(spark, small_tables):
    df = jobs._clicks(spark, small_tables).where(F.col("uid") == "x").select("uid", "timestamp")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(uid), EqualTo(uid,x)]" in plan
    assert "ReadSchema: struct<uid:string,timestamp:bigint>" in plan


def test_only_the_stateful_rule_runs_python(spark, small_tables):
    assert "Python" not in _plan(jobs.ctr_before_after(spark, small_tables))
    assert "Python" not in _plan(jobs.decode_events(spark, small_tables))
    assert "MapInPandas" in _plan(jobs.ip_overflow(spark, small_tables))
