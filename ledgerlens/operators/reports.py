"""Reports on whole tables: how useful features are, and how far two exports agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import epoch_seconds, utc_instant
from ledgerlens.operators.skew import broadcast_if_small, split_hot_join
from ledgerlens.sources.sinks import cut_lineage

_GROUPS = ["flagged", "unflagged", "train", "test"]


def _value_counts(table: DataFrame, columns: list[str], groups: dict[str, Column]) -> DataFrame:
    """``feature, value`` and, for each of ``_GROUPS``, how many of its addresses have that value."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 6).alias("value")) for c in columns])
    members = [groups.get(g, F.lit(False)).cast("long").alias(g) for g in _GROUPS]
    return table.select(F.inline(values), *members).groupBy("feature", "value").agg(*[F.sum(g).alias(g) for g in _GROUPS])


def _with_counts_below(counts: DataFrame) -> DataFrame:
    """``counts`` plus, for each group, ``<group>_below``, its addresses with a lower value, and
    ``<group>_all``, all of them.

    Values are put in order over all tasks. Counts are added up within each task's range, and the
    ranges before it add one figure each, so no task gets all values of a feature.
    """
    ranged = cut_lineage(
        counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id())
    )
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("feature", "range").agg(*[F.sum(g).alias(f"{g}_n") for g in _GROUPS])
    ranges = ranges.select(
        "feature",
        "range",
        *[F.coalesce(F.sum(f"{g}_n").over(earlier), F.lit(0)).alias(f"{g}_before") for g in _GROUPS],
        *[F.sum(f"{g}_n").over(Window.partitionBy("feature")).alias(f"{g}_all") for g in _GROUPS],
    )
    lower = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(ranges, ["feature", "range"]).withColumns(
        {f"{g}_below": F.col(f"{g}_before") + F.coalesce(F.sum(g).over(lower), F.lit(0)) for g in _GROUPS}
    )


def feature_report(
    features: DataFrame, flagged: DataFrame, train: DataFrame, test: DataFrame, columns: list[str]
) -> DataFrame:
    """``feature, auc, drift, zero_share`` for each of ``columns``, from whole tables of features.

    ``auc`` is the share of pairs of a flagged and an unflagged address in which the flagged one
    has the higher value, ties counting half. ``drift`` is the greatest difference between the
    shares of addresses up to any value in ``train`` and ``test``. Both are NULL if a side has no
    address. ``zero_share`` is the share of zeros in ``features``. Values count to six decimals.
    """
    reported = broadcast_if_small(flagged).select("address", F.lit(True).alias("_flagged"))
    is_flagged = F.coalesce("_flagged", F.lit(False))
    counts = (
        _value_counts(features.join(reported, "address", "left"), columns, {"flagged": is_flagged, "unflagged": ~is_flagged})
        .unionByName(_value_counts(train, columns, {"train": F.lit(True)}))
        .unionByName(_value_counts(test, columns, {"test": F.lit(True)}))
        .groupBy("feature", "value")
        .agg(*[F.sum(g).alias(g) for g in _GROUPS])
    )
    won = F.col("flagged") * (F.col("unflagged_below") + F.col("unflagged") / 2)
    pairs = F.max("flagged_all").cast("double") * F.max("unflagged_all")

    def share_up_to(group: str) -> Column:
        return F.try_divide(F.col(f"{group}_below") + F.col(group), F.col(f"{group}_all"))

    known = F.col("flagged") + F.col("unflagged")
    report = _with_counts_below(counts).groupBy("feature").agg(
        F.try_divide(F.sum(won), pairs).alias("auc"),
        F.max(F.abs(share_up_to("train") - share_up_to("test"))).alias("drift"),
        F.try_divide(F.sum(F.when(F.col("value") == 0, known).otherwise(0)), F.sum(known)).alias("zero_share"),
    )
    names = features.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(report, "feature", "left")


COMPARED_COLUMNS = [
    "coin", "dst", "dst_type", "fee", "gas_limit", "gas_used", "is_loop",
    "src", "src_type", "status", "ts", "tx_type", "value",
]


def reconcile_exports(current: DataFrame, legacy: DataFrame, start, end) -> DataFrame:
    """Two ledgers compared transaction by transaction: one row per hash that either has with
    ``start <= ts < end``.

    ``found_in`` is ``both``, ``current`` or ``legacy``; ``current_rows`` and ``legacy_rows`` count
    all rows with the hash. ``differences`` names the columns whose set of values differs between
    the two, NULL being a value like any other; it is empty if only one ledger has the hash.

    Sets are compared value by value and never gathered, so a hash may have any number of rows.
    """
    columns = ["tx_hash", *COMPARED_COLUMNS]
    rows = current.select(*columns, F.lit(True).alias("is_current")).unionByName(
        legacy.select(*columns, F.lit(False).alias("is_current"))
    )
    within = (F.col("ts") >= utc_instant(start)) & (F.col("ts") < utc_instant(end))
    hashes = cut_lineage(rows.where(within).select("tx_hash").distinct())
    rows = cut_lineage(split_hot_join(rows, hashes, "tx_hash", "tx_hash", how="left_semi"))
    found = cut_lineage(
        rows.groupBy("tx_hash").agg(
            F.count_if("is_current").alias("current_rows"), F.count_if(~F.col("is_current")).alias("legacy_rows")
        )
    )
    in_both = (F.col("current_rows") > 0) & (F.col("legacy_rows") > 0)
    shared = split_hot_join(rows, found.where(in_both).select("tx_hash"), "tx_hash", "tx_hash", how="left_semi")
    values = [
        F.struct(F.lit(c).alias("name"), (epoch_seconds(c) if c == "ts" else F.col(c)).cast("string").alias("value"))
        for c in COMPARED_COLUMNS
    ]
    differences = (
        shared.select("tx_hash", "is_current", F.inline(F.array(*values)))
        .groupBy("tx_hash", "name", "value")
        .agg(F.bool_and("is_current").alias("only_current"), F.bool_or("is_current").alias("any_current"))
        .where(F.col("only_current") | ~F.col("any_current"))
        .groupBy("tx_hash")
        .agg(F.sort_array(F.collect_set("name")).alias("differences"))
    )
    found_in = F.when(in_both, "both").when(F.col("current_rows") > 0, "current").otherwise("legacy")
    return found.join(differences, "tx_hash", "left").select(
        "tx_hash",
        found_in.alias("found_in"),
        "current_rows",
        "legacy_rows",
        F.coalesce("differences", F.array().cast("array<string>")).alias("differences"),
    )
