"""Labelled datasets: split the feature table by the active watchlist, sample negatives.

Sampling is reproducible and exact: unflagged rows are ordered by the MD5 of a seed and the
address, and the first ``k`` are taken. To do that without sorting or gathering the whole
table, rows are bucketed by the first four hex digits of that hash (65,536 buckets, evenly
filled because MD5 is uniform). A histogram of bucket sizes, at most 65,536 small rows, finds
the bucket where the ``k``-th row falls; every row of earlier buckets is taken with a plain
filter, and only that one bucket, about 1/65,536 of the rows, is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.base58 import with_base58check
from ledgerlens.functions.columns import seeded_hash, utc_instant
from ledgerlens.operators.features import aggregate_legs, basic_feature_aggs
from ledgerlens.operators.ledger import DEFAULT_CHAIN, Chain, address_legs
from ledgerlens.operators.skew import broadcast_if_small

DEFAULT_RATIO = 10
DEFAULT_SEED = "114514"
_BUCKET_HEX_DIGITS = 4


def flagged_features(features: DataFrame, active: DataFrame) -> DataFrame:
    """Feature rows of active watchlist addresses."""
    return features.join(broadcast_if_small(active).select("address"), "address", "left_semi")


def unflagged_features(features: DataFrame, active: DataFrame) -> DataFrame:
    """Feature rows of every other address."""
    return features.join(broadcast_if_small(active).select("address"), "address", "left_anti")


def label_counts(features: DataFrame, active: DataFrame) -> DataFrame:
    """One row: sizes of the active watchlist, the feature table and its two parts.

    The feature table is scanned once and tagged by a join with the (size-checked,
    usually broadcast) active watchlist; it is never shuffled just to be counted.
    """
    n_active = active.count()
    tagged = features.select("address").join(
        broadcast_if_small(active).select("address", F.lit(True).alias("_flagged")),
        "address",
        "left",
    )
    flagged = F.coalesce(F.col("_flagged"), F.lit(False))
    return tagged.agg(
        F.lit(n_active).cast("bigint").alias("active_watchlist"),
        F.count(F.lit(1)).alias("feature_rows"),
        F.count_if(flagged).cast("bigint").alias("flagged_rows"),
        F.count_if(~flagged).cast("bigint").alias("unflagged_rows"),
    )


def seeded_smallest(df: DataFrame, k: int, seed: str = DEFAULT_SEED, key: str = "address") -> DataFrame:
    """The ``k`` rows of ``df`` with the smallest ``md5(seed || key)``, ties by ``key``.

    Exact and independent of partitioning; see the module notes for how it avoids a global
    sort. The result has ``df``'s columns.
    """
    if k <= 0:
        return df.limit(0)
    h = seeded_hash(seed, key)
    keyed = df.withColumns(
        {
            "_h": h,
            "_bucket": F.conv(F.substring(h, 1, _BUCKET_HEX_DIGITS), 16, 10).cast("int"),
        }
    )
    histogram = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).orderBy("_bucket")
    before = 0
    boundary = None
    for row in histogram.collect():
        if before + row["n"] >= k:
            boundary = row["_bucket"]
            break
        before += row["n"]
    if boundary is None:  # k covers every row
        return df
    whole = keyed.where(F.col("_bucket") < boundary)
    partial = (
        keyed.where(F.col("_bucket") == boundary)
        .orderBy(F.col("_h"), F.col(key))
        .limit(k - before)
    )
    return whole.unionByName(partial).drop("_h", "_bucket")


def sample_negatives(
    unflagged: DataFrame,
    n_flagged: int,
    ratio: int = DEFAULT_RATIO,
    seed: str = DEFAULT_SEED,
) -> DataFrame:
    """At most ``ratio * n_flagged`` unflagged rows, chosen by the seeded hash order."""
    return seeded_smallest(unflagged, ratio * n_flagged, seed)


def labelled_dataset(
    flagged: DataFrame,
    unflagged: DataFrame,
    ratio: int = DEFAULT_RATIO,
    seed: str = DEFAULT_SEED,
) -> DataFrame:
    """All flagged rows labelled 1 and up to ``ratio`` sampled unflagged rows per flagged
    row labelled 0. Counts the flagged rows once to size the sample."""
    n_flagged = flagged.count()
    negatives = sample_negatives(unflagged, n_flagged, ratio, seed)
    return flagged.withColumn("label", F.lit(1)).unionByName(
        negatives.withColumn("label", F.lit(0))
    )


def _in_period(period: tuple) -> Column:
    start, end = period
    ts = F.col("ts")
    return F.coalesce((ts >= utc_instant(start)) & (ts < utc_instant(end)), F.lit(False))


def period_overlap(ledger: DataFrame, train: tuple, test: tuple) -> DataFrame:
    """Addresses active in both half-open periods ``[start, end)``."""
    return (
        address_legs(ledger.where(_in_period(train) | _in_period(test)))
        .groupBy("address")
        .agg(F.bool_or(_in_period(train)).alias("_train"), F.bool_or(_in_period(test)).alias("_test"))
        .where(F.col("_train") & F.col("_test"))
        .select("address")
    )


def overlap_features(
    ledger: DataFrame, train: tuple, test: tuple, chain: Chain = DEFAULT_CHAIN
) -> DataFrame:
    """Basic features, over the whole ledger, of the addresses active in both periods. The
    periods are told in the same grouping as the features."""
    periods = {"_train": F.bool_or(_in_period(train)), "_test": F.bool_or(_in_period(test))}
    return (
        aggregate_legs(address_legs(ledger), basic_feature_aggs(chain) | periods)
        .where(F.col("_train") & F.col("_test"))
        .drop(*periods)
    )


def first_reports(watchlist: DataFrame) -> DataFrame:
    """``address, reported_at``: when each decodable reported address was first reported.
    Reports without a time don't count."""
    return (
        with_base58check(watchlist.where(F.col("reported_at").isNotNull()), "address")
        .where(F.col("hex_address").isNotNull())
        .groupBy(F.col("hex_address").alias("_reported"))
        .agg(F.min("reported_at").alias("reported_at"))
        .withColumnRenamed("_reported", "address")
    )


def label_known_by(features: DataFrame, reports: DataFrame, end) -> DataFrame:
    """``features`` with a ``label``: 1 for addresses reported before ``end``, else 0."""
    known = reports.where(F.col("reported_at") < utc_instant(end)).select(
        "address", F.lit(1).alias("label")
    )
    return features.join(broadcast_if_small(known), "address", "left").select(
        *features.columns, F.coalesce("label", F.lit(0)).alias("label")
    )
