"""The approximate queries stay inside their error bounds against exact answers."""

from pyspark.sql import functions as F

from adquality import jobs
from adquality.functions.columns import tumble_start


def test_distinct_ips_within_five_percent(spark, odd_tables):
    clicks = jobs._clicks(spark, odd_tables).where(F.col("uid").isNotNull() & F.col("ip").isNotNull())
    exact = clicks.groupBy("uid", tumble_start("timestamp", 60).alias("window_start")).agg(
        F.count_distinct("ip").alias("exact"))
    est = jobs.approx_distinct_ips(spark, odd_tables)
    rows = exact.join(est, ["uid", "window_start"], "full").collect()
    assert rows and all(r["n_ips_est"] is not None and abs(r["n_ips_est"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


def test_active_users_within_five_percent(spark, odd_tables):
    c, d = jobs._clicks(spark, odd_tables), jobs._displays(spark, odd_tables)
    both = c.select("uid", "timestamp").unionByName(d.select("uid", "timestamp")).where(F.col("uid").isNotNull())
    exact = both.groupBy(tumble_start("timestamp", 60).alias("window_start")).agg(F.count_distinct("uid").alias("exact"))
    rows = exact.join(jobs.approx_active_users(spark, odd_tables), "window_start", "full").collect()
    assert rows and all(abs(r["users_est"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


def test_heavy_hitters_bounds(spark, odd_tables):
    clicks = jobs._clicks(spark, odd_tables).where(F.col("ip").isNotNull())
    n = clicks.count()
    exact = {r["ip"]: r["count"] for r in clicks.groupBy("ip").count().collect()}
    est = {r["ip"]: r["n_clicks_est"] for r in jobs.heavy_hitter_ips(spark, odd_tables).collect()}
    assert {ip for ip, c in exact.items() if c >= 0.01 * n} <= set(est)
    assert all(exact[ip] >= 0.009 * n and abs(v - exact[ip]) <= 0.001 * n for ip, v in est.items())


def test_ctr_quantiles_rank_error(spark, odd_tables):
    values = {
        "raw": sorted(r["ctr"] for r in jobs.ctr_by_user(spark, odd_tables).collect()),
        "cleaned": sorted(r["ctr"] for r in jobs.ctr_cleaned(spark, odd_tables).collect()),
    }
    rows = jobs.ctr_quantiles_approx(spark, odd_tables).collect()
    assert len(rows) == 10
    for r in rows:
        vals = values[r["stage"]]
        n, q, v = len(vals), r["q"], r["ctr_value"]
        assert sum(x <= v for x in vals) >= (q - 0.01) * n
        assert sum(x >= v for x in vals) >= (1 - q - 0.01) * n
