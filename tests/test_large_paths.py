"""The plans taken when nothing fits a broadcast: every job with expected-result SQL gives
the same rows with broadcasting disabled and every key of more than a few rows salted, as
on a cluster where the watchlist, the labelled set and the vertex tables are all large."""

from __future__ import annotations

import pytest

from ledgerlens.operators.skew import BROADCAST_ROWS_CONF, ROWS_PER_TASK_CONF
from tests.sqlcheck import assert_same_rows
from tests.test_against_sql import CASES


@pytest.fixture()
def no_broadcasts(spark):
    spark.conf.set(BROADCAST_ROWS_CONF, "0")
    spark.conf.set(ROWS_PER_TASK_CONF, "7")
    yield
    for conf in (BROADCAST_ROWS_CONF, ROWS_PER_TASK_CONF):
        spark.conf.unset(conf)


@pytest.mark.parametrize("job, sql", CASES)
def test_without_broadcasts(spark, sf0001, no_broadcasts, job, sql):
    assert_same_rows(job(spark, sf0001), sql, sf0001)
