"""The basic features as a table of daily partial results that can be merged.

Counts, sums, minima and maxima of an address's day add up to those of any run of days. So the
features of a time window, or of many windows, need no second look at the ledger. Rows that
arrive later are added as partial results of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import utc_datetime, zero_if_null
from ledgerlens.operators.ledger import DEFAULT_CHAIN, Chain, address_legs
from ledgerlens.operators.tokens import utc_day

KINDS = ["received", "sent", "to_contract"]
_COUNTS = ["received_count", "sent_count", "contracts_created", *[f"{kind}_n" for kind in KINDS]]


def daily_partials(ledger: DataFrame, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """``day, address`` and what the basic features of that UTC day are made of. Ledger rows
    without a time belong to no day and are left out."""
    out = F.col("is_out")
    tx_type = F.col("tx_type")
    of_kind = dict(
        zip(KINDS, [~out & (tx_type == chain.native), out & (tx_type == chain.native), out & (tx_type == chain.to_contract)])
    )
    aggs = {
        "received_count": F.count_if(~out),
        "sent_count": F.count_if(out),
        "contracts_created": F.count_if(out & (tx_type == chain.create_contract)),
    }
    for kind, belongs in of_kind.items():
        value = F.when(belongs, F.col("value"))
        for name, aggregate in (("n", F.count), ("min", F.min), ("max", F.max), ("total", F.sum)):
            aggs[f"{kind}_{name}"] = aggregate(value)
    legs = address_legs(ledger.where(F.col("ts").isNotNull()))
    return legs.groupBy(utc_day("ts").alias("day"), "address").agg(*[c.alias(n) for n, c in aggs.items()])


def merged(partials: DataFrame, *keys: Column | str) -> DataFrame:
    """Partial results added up per combination of ``keys``; they stay partial results."""
    aggs = [F.sum(c).alias(c) for c in _COUNTS]
    for kind in KINDS:
        for name, aggregate in (("min", F.min), ("max", F.max), ("total", F.sum)):
            aggs.append(aggregate(f"{kind}_{name}").alias(f"{kind}_{name}"))
    return partials.groupBy(*keys).agg(*aggs)


def finished(partials: DataFrame, *keys: str) -> DataFrame:
    """The basic features that merged partial results stand for."""
    columns = [(F.col("received_count") + F.col("sent_count")).alias("total_transactions")]
    columns += [F.col(c) for c in ("received_count", "sent_count", "contracts_created")]
    for kind in KINDS:
        least, most, total, n = [F.col(f"{kind}_{c}") for c in ("min", "max", "total", "n")]
        mean = F.greatest(least, F.least(most, F.try_divide(total, n)))  # rounding may pass them
        for name, value in (("min", least), ("max", most), ("avg", mean), ("total", total)):
            columns.append(zero_if_null(value).cast("double").alias(f"{kind}_{name}"))
    return partials.select(*keys, *columns)


def _midnight(value: str | dt.datetime | dt.date) -> dt.date:
    at = utc_datetime(value)
    if at.time() != dt.time():
        raise ValueError(f"daily partial results can't tell what happened before {at}")
    return at.date()


def features_between(partials: DataFrame, start, end) -> DataFrame:
    """The basic features over the days from ``start`` until before ``end``, both midnights in
    UTC: those of ``window_basic_features``."""
    days = partials.where((F.col("day") >= _midnight(start)) & (F.col("day") < _midnight(end)))
    return finished(merged(days, "address"), "address")


def weekly_features(partials: DataFrame, weeks: int = 4) -> DataFrame:
    """``as_of, address`` and the basic features over the ``weeks`` weeks before each Monday
    ``as_of``, for all Mondays that have an active day in that time.

    Days are first added up to weeks, so each address and week is copied ``weeks`` times and not
    each day.
    """
    monday = F.date_trunc("week", "day").cast("date")
    by_week = merged(partials, monday.alias("week"), "address")
    following = F.transform(F.sequence(F.lit(1), F.lit(weeks)), lambda i: F.date_add("week", i * 7))
    windows = merged(by_week.withColumn("as_of", F.explode(following)), "as_of", "address")
    return finished(windows, "as_of", "address")
