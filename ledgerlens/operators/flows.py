"""Where money goes on: transfers that follow from one another."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import epoch_seconds
from ledgerlens.operators.ledger import DEFAULT_CHAIN, Chain
from ledgerlens.operators.skew import heavy_keys, split_hot_join
from ledgerlens.operators.triangles import directed_triangles
from ledgerlens.sources.sinks import cut_lineage

PASSING_SECONDS = 3600
LEAST_SHARE = 0.95


def pass_through_pairs(
    ledger: DataFrame, seconds: int = PASSING_SECONDS, least_share: float = LEAST_SHARE
) -> DataFrame:
    """Receipts paired with onward transfers of the same coin by their receiver, at most
    ``seconds`` later and of at least ``least_share`` of the amount but no more than it.

    An interval join in two dimensions. Times are binned by ``seconds``, amounts by powers of
    ``least_share``. An onward transfer lies in one bin; a receipt looks into those that its
    partners can be in, two by time and two or three by amount. So a busy address compares only
    transfers that are close in both. Repeated ledger rows count once; transfers to oneself, and
    those without a time, receiver or amount, don't count.
    """
    moves = ledger.where(
        F.col("ts").isNotNull() & (F.col("value") > 0) & (F.col("src") != F.col("dst"))
    ).select("ts", "src", "dst", "coin", "value", "tx_hash").distinct()

    def amount_bin(value: Column) -> Column:
        return F.floor(F.log(value) / -math.log(least_share))

    time_bin = F.floor(epoch_seconds("ts") / seconds)
    lowest = F.col("value") * least_share
    receipts = moves.select(
        F.col("src").alias("source"),
        F.col("dst").alias("via"),
        "coin",
        F.col("ts").alias("received_at"),
        F.col("value").alias("received_value"),
        F.col("tx_hash").alias("received_hash"),
        lowest.alias("_lowest"),
        F.sequence(amount_bin(lowest), amount_bin(F.col("value"))).alias("_amounts"),
        F.explode(F.array(time_bin, time_bin + 1)).alias("_time"),
    ).withColumn("_amount", F.explode("_amounts"))
    onward = moves.select(
        F.col("src").alias("via"),
        F.col("dst").alias("target"),
        "coin",
        F.col("ts").alias("sent_at"),
        F.col("value").alias("sent_value"),
        F.col("tx_hash").alias("sent_hash"),
        time_bin.alias("_time"),
        amount_bin(F.col("value")).alias("_amount"),
    )
    delay = epoch_seconds("sent_at") - epoch_seconds("received_at")
    return (
        receipts.join(onward, ["via", "coin", "_time", "_amount"])
        .where(delay.between(0, seconds) & F.col("sent_value").between(F.col("_lowest"), F.col("received_value")))
        .select(
            "source", "via", "target", "coin", "received_at", "sent_at",
            "received_value", "sent_value", "received_hash", "sent_hash",
        )
    )


def _ranked_edges(ledger: DataFrame, chain: Chain) -> tuple[DataFrame, DataFrame]:
    """The pairs of addresses with transfers between them, ``low, high, there, back``, and the
    addresses, ``id, address``. Ids ascend with the number of partners. ``there`` is the native
    value sent from ``low`` to ``high``, NULL without a transfer, ``back`` the reverse. Addresses
    that only send, only receive or have one partner are in no ring and left out."""
    native = F.coalesce(F.when(F.col("tx_type") == chain.native, F.col("value")), F.lit(0.0))
    upward = F.col("src") < F.col("dst")
    pairs = cut_lineage(
        ledger.where(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.sum(F.when(upward, native)).alias("ab"), F.sum(F.when(~upward, native)).alias("ba"))
    )
    up, down = F.col("ab").isNotNull(), F.col("ba").isNotNull()
    ends = F.array(
        F.struct(F.col("a").alias("address"), up.alias("sends"), down.alias("receives")),
        F.struct(F.col("b").alias("address"), down.alias("sends"), up.alias("receives")),
    )
    addresses = cut_lineage(
        pairs.select(F.inline(ends))
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("n"), F.bool_or("sends").alias("sends"), F.bool_or("receives").alias("receives"))
        .where(F.col("sends") & F.col("receives") & (F.col("n") > 1))
        .orderBy("n", "address")
        .select("address", "n", F.monotonically_increasing_id().alias("id"))
    )
    busy = heavy_keys(addresses, "address", "n")
    for end in ("a", "b"):
        ids = addresses.select("address", F.col("id").alias(f"id_{end}"))
        pairs = split_hot_join(pairs, ids, end, "address", busy).drop(end)
    ascending = F.col("id_a") < F.col("id_b")
    edges = pairs.select(
        F.least("id_a", "id_b").alias("low"),
        F.greatest("id_a", "id_b").alias("high"),
        F.when(ascending, F.col("ab")).otherwise(F.col("ba")).alias("there"),
        F.when(ascending, F.col("ba")).otherwise(F.col("ab")).alias("back"),
    )
    return cut_lineage(edges), addresses.select("id", "address")


def circular_transfers(ledger: DataFrame, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """Rings of three addresses that pass transfers round: ``address_a, address_b, address_c`` in
    the direction of the transfers, the smallest first, and ``circulated``, the least native
    value on any of the three ways.

    What is shuffled grows with the pairs of addresses that deal with each other, not with the
    pairs of their partners.
    """

    def ring(a: Column, b: Column, c: Column, ways: list[str]) -> Column:
        known = F.col(ways[0]).isNotNull() & F.col(ways[1]).isNotNull() & F.col(ways[2]).isNotNull()
        turned = F.when((a < b) & (a < c), F.array(a, b, c)).when(b < c, F.array(b, c, a)).otherwise(F.array(c, a, b))
        return F.when(known, F.struct(turned.alias("ring"), F.least(*ways).alias("circulated")))

    x, y, z = F.col("x"), F.col("y"), F.col("z")
    both = F.array_compact(F.array(ring(x, y, z, ["xy", "yz", "zx"]), ring(x, z, y, ["xz", "zy", "yx"])))
    return directed_triangles(*_ranked_edges(ledger, chain)).select(F.inline(both)).select(
        *[F.col("ring")[i].alias(f"address_{name}") for i, name in enumerate("abc")], "circulated"
    )
