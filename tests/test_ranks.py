"""Quantiles by rank selection equal those of sorted values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adquality.operators.profiling import distributions
from adquality.operators.ranks import exact_quantiles, value_counts

QUANTILES = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


@pytest.mark.parametrize("ranges", [2, 7, 256])
def test_equal_to_sorted_values(spark, ranges):
    draw = np.random.default_rng(5)
    series = {
        "spread": draw.normal(size=3000) * 1e6,
        "one hot value": np.concatenate([np.full(5000, 3.0), draw.integers(-50, 50, 700)]),
        "two": np.array([1.0, 10.0]),
        "single": np.array([-4.0]),
    }
    rows = [(name, float(value)) for name, values in series.items() for value in values]
    table = spark.createDataFrame(rows, "series string, value double")
    counts = table.groupBy("series", "value").agg(F.count("*").alias("weight"))
    found = {row["series"]: row for row in exact_quantiles(counts, "series", QUANTILES, ranges).collect()}
    assert found.keys() == series.keys()
    for name, values in series.items():
        assert found[name]["n"] == len(values)
        assert found[name]["quantiles"] == pytest.approx(np.quantile(values, QUANTILES))


def test_nulls_are_no_values(spark):
    counts = value_counts(spark.createDataFrame([(1,), (1,), (None,)], "n int"), "n")
    assert [tuple(row) for row in counts.collect()] == [(1.0, 2)]


def test_summary_of_full_short_and_empty_profiles(spark):
    profile = spark.createDataFrame([(1,), (1,), (2,), (10,)], "n long")
    rows = distributions({"full": (profile, "n"), "one": (profile.where("n = 2"), "n"), "none": (profile.limit(0), "n")})
    found = {row["series"]: tuple(row)[1:] for row in rows.collect()}
    assert found["full"] == pytest.approx((4, 3.5, np.std([1, 1, 2, 10], ddof=1), 1, 1, 1.5, 4, 10))
    assert found["one"] == (1, 2, None, 2, 2, 2, 2, 2)
    assert found["none"] == (0, *[None] * 7)
