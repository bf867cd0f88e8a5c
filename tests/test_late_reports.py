"""Late-report alerts are the same however transfers and reports arrive, and across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.plans.streams import STREAM_LATE_REPORT_ALERTS_SQL
from ledgerlens.schema import WATCHLIST
from ledgerlens.streaming import jobs, late_reports
from tests.builders import START, transfers
from tests.sqlcheck import assert_same_rows

DAY = 86400


class Feed:
    """Two landing folders, and one query that is started anew for each arrival."""

    def __init__(self, spark):
        self.spark, self.root = spark, tempfile.mkdtemp(prefix="ledgerlens-reports-")
        for name in ("transfers", "reports"):
            os.makedirs(f"{self.root}/{name}")

    def arrive(self, **files):
        for name, rows in files.items():
            rows.coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")
        return self.run()

    def run(self):
        return late_reports.stream_late_report_alerts(
            jobs.transfer_stream(self.spark, f"{self.root}/transfers"),
            jobs.report_stream(self.spark, f"{self.root}/reports"),
            f"{self.root}/alerts",
            f"{self.root}/checkpoint",
        )

    def alerts(self):
        return self.spark.read.schema(late_reports.ALERTS).parquet(f"{self.root}/alerts")


@pytest.mark.parametrize("order", ["trtr", "rrtt"])
def test_order_of_arrival_and_restarts_do_not_matter(spark, sf0001, order):
    def halves(table, time):
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        ranked = rows.withColumn("_half", F.ntile(2).over(Window.orderBy(time)))
        return iter([ranked.where(F.col("_half") == i).drop("_half") for i in (1, 2)])

    parts = {"t": ("transfers", halves("transfers", "ingested_at")), "r": ("reports", halves("watchlist", "reported_at"))}
    feed = Feed(spark)
    for letter in order:
        name, rows = parts[letter]
        feed.arrive(**{name: next(rows)})
    feed.run()
    assert_same_rows(feed.alerts(), STREAM_LATE_REPORT_ALERTS_SQL, sf0001)


def test_transfers_wait_no_longer_than_thirty_days(spark):
    feed = Feed(spark)
    old = [dict(t=60 * i, sender=f"0x{i:040x}", receiver="0xb") for i in range(20)]
    feed.arrive(transfers=transfers(spark, old))
    for day in (45, 46):  # what is over goes with the batch after the one that tells the time
        # Made-up reports of the same valid address.
        at = START + dt.timedelta(days=day)
        report = ("T9yD14Nj9j7xAB4dbGeiX9h8unkKHxuWwb", "scam", "feed", at, None)
        query = feed.arrive(
            transfers=transfers(spark, [dict(t=day * DAY, sender="0xc", receiver="0xd")]),
            reports=spark.createDataFrame([report], WATCHLIST),
        )
    joined = query.recentProgress[-1].stateOperators[0]
    # The parties of the two new transfers and the copies of the report.
    assert joined.numRowsTotal <= 4 + late_reports.SALTS
