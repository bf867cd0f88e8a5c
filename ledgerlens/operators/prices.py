"""Prices of coins over time, and the value of transfers at the price known then.

The as-of match works on one time-ordered run of transfers and prices per coin. The native coin
alone may hold most transfers, so runs are cut into hours, each opened by the last price before
it. Those prices come from one row per coin and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import epoch_seconds, fold_case

SLICE_SECONDS = 3600


def quoted_prices(raw_legacy: DataFrame) -> DataFrame:
    """``coin, priced_at, price``: the rates that the older export quotes with its transfers. A
    coin quoted several times in a second has the rate of the highest ``id``."""
    quotes = raw_legacy.where(F.col("epoch_seconds").isNotNull() & F.col("rate").isNotNull())
    priced_at = F.timestamp_seconds(F.col("epoch_seconds").cast("bigint")).alias("priced_at")
    return quotes.groupBy(fold_case("coin").alias("coin"), priced_at).agg(
        F.max_by("rate", "id").alias("price")
    )


def opening_prices(transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """``coin, slice, known``: the last price before each slice that has transfers."""
    slices = transfers.select("coin", "slice").distinct().withColumn("last", F.lit(None).cast("struct<priced_at:timestamp,price:double>"))
    last = prices.groupBy("coin", "slice").agg(F.max(F.struct("priced_at", "price")).alias("last"))
    both = slices.unionByName(last).groupBy("coin", "slice").agg(F.max("last").alias("last"))
    before = Window.partitionBy("coin").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    known = both.select("coin", "slice", F.last("last", ignorenulls=True).over(before).alias("known"))
    return known.where(F.col("known").isNotNull())


def value_transfers(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """``ledger`` with ``price``, the last one of the coin at or before the transfer, the time
    ``priced_at`` that it is from, and ``worth``, the value at that price.

    ``prices`` has at most one ``price`` per ``coin`` and ``priced_at``. All three columns are
    NULL where no price was known yet or the transfer has no time. The ledger is read three
    times, so a stored table is best.
    """

    def sliced(rows: DataFrame, time: str) -> DataFrame:
        return rows.withColumn("slice", F.floor(epoch_seconds(time) / SLICE_SECONDS))

    columns = ledger.columns
    timed = sliced(ledger.where(F.col("ts").isNotNull()), "ts")
    prices = sliced(prices, "priced_at")
    known = prices.select("coin", "slice", F.struct("priced_at", "price").alias("known"))
    known = known.unionByName(opening_prices(timed, prices))
    run = timed.select("coin", "slice", "ts", F.struct(*columns).alias("row")).unionByName(
        known.withColumn("ts", F.col("known.priced_at")), allowMissingColumns=True
    )
    # Of what happens in the same moment, the price comes first.
    in_time = Window.partitionBy("coin", "slice").orderBy("ts", F.col("row").isNotNull())
    valued = (
        run.withColumn("known", F.last("known", ignorenulls=True).over(in_time))
        .where(F.col("row").isNotNull())
        .select("row.*", "known.price", "known.priced_at")
    )
    untimed = ledger.where(F.col("ts").isNull())
    return valued.unionByName(untimed, allowMissingColumns=True).withColumn(
        "worth", F.col("value") * F.col("price")
    )
