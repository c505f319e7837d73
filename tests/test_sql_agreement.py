"""Every query with a SQL statement of its result agrees with DuckDB on the small and odd tables."""

import pytest

from adquality import expected_sql, jobs
from adquality.streaming import jobs as streams
from tests.compare import compare

STATEMENTS = expected_sql.statements()
BATCH = sorted(n for n in STATEMENTS if hasattr(jobs, n))
STREAMS = sorted(n for n in STATEMENTS if not hasattr(jobs, n))


def _job(name):
    return getattr(jobs, name, None) or getattr(streams, name)


def test_every_statement_has_a_job():
    for name in STATEMENTS:
        assert callable(_job(name)), name


@pytest.mark.parametrize("name", BATCH)
def test_batch_small(spark, small_tables, name):
    assert compare(_job(name)(spark, small_tables), STATEMENTS[name], small_tables) is None


@pytest.mark.parametrize("name", BATCH)
def test_batch_odd(spark, odd_tables, name):
    assert compare(_job(name)(spark, odd_tables), STATEMENTS[name], odd_tables) is None


@pytest.mark.parametrize("name", STREAMS)
def test_stream_odd(spark, odd_tables, name):
    assert compare(_job(name)(spark, odd_tables), STATEMENTS[name], odd_tables) is None
