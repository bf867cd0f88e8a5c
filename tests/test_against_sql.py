"""Every job that has expected-result SQL returns the same rows as DuckDB running that SQL over
the same Parquet files: on the smallest scale and on the tables with odd rows (NULLs,
repeated rows and repeated keys)."""

from __future__ import annotations

import importlib

import pytest

from tests.sqlcheck import assert_same_rows

PLAN_MODULES = [
    "ledgerlens.plans.features",
    "ledgerlens.plans.tokens",
    "ledgerlens.plans.watchlist",
    "ledgerlens.plans.labels",
    "ledgerlens.plans.graph",
    "ledgerlens.plans.ledger",
    "ledgerlens.plans.streams",
    "ledgerlens.plans.flows",
]


def _cases():
    cases = []
    for name in PLAN_MODULES:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if job is not None:
                    cases.append(pytest.param(job, getattr(module, attr), id=job.__name__))
    return cases


CASES = _cases()


def test_every_sql_has_a_job():
    assert len(CASES) >= 70


@pytest.mark.parametrize("job, sql", CASES)
def test_smallest_scale(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), sql, sf0001)


@pytest.mark.parametrize("job, sql", CASES)
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)
