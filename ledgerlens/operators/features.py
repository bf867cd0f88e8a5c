"""Per-address count, value and timing features.

Every feature is a named aggregate Column over the legs table (one row per party per ledger
row). Any set of them runs in one ``groupBy('address')``: one scan of the ledger and one
shuffle, where the partial aggregate on the map side turns even an address holding a third of
all rows into one buffer per task. The address universe comes from the same grouping, so no
left joins are needed to put the zeros in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    epoch_seconds,
    mean_gap_seconds,
    utc_instant,
    zero_if_null,
)
from ledgerlens.operators.ledger import DEFAULT_CHAIN, Chain, address_legs
from ledgerlens.operators.skew import split_hot_join


def _out() -> Column:
    return F.col("is_out")


def _in() -> Column:
    return ~F.col("is_out")


def _type_is(tx_type: str) -> Column:
    return F.col("tx_type") == tx_type


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def _value_stats(prefix: str, cond: Column) -> dict[str, Column]:
    v = F.when(cond, F.col("value"))
    # A sum of equal doubles may round the mean just past them.
    mean = F.greatest(F.min(v), F.least(F.max(v), F.avg(v)))
    return {
        f"{prefix}_min": zero_if_null(F.min(v)).cast("double"),
        f"{prefix}_max": zero_if_null(F.max(v)).cast("double"),
        f"{prefix}_avg": zero_if_null(mean).cast("double"),
        f"{prefix}_total": zero_if_null(F.sum(v)).cast("double"),
    }


def basic_feature_aggs(chain: Chain = DEFAULT_CHAIN) -> dict[str, Column]:
    """The sixteen basic features, as aggregates over legs, in output order."""
    aggs: dict[str, Column] = {
        "total_transactions": F.count(F.lit(1)).cast("bigint"),
        "received_count": _count_if(_in()),
        "sent_count": _count_if(_out()),
        "contracts_created": _count_if(_out() & _type_is(chain.create_contract)),
    }
    aggs.update(_value_stats("received", _in() & _type_is(chain.native)))
    aggs.update(_value_stats("sent", _out() & _type_is(chain.native)))
    aggs.update(_value_stats("to_contract", _out() & _type_is(chain.to_contract)))
    return aggs


# Feature columns of ``basic_features``, in output order.
BASIC_FEATURES = [
    "total_transactions", "received_count", "sent_count", "contracts_created",
    "received_min", "received_max", "received_avg", "received_total",
    "sent_min", "sent_max", "sent_avg", "sent_total",
    "to_contract_min", "to_contract_max", "to_contract_avg", "to_contract_total",
]


def aggregate_legs(legs: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    """Run a set of named leg aggregates in one grouping by address."""
    return legs.groupBy("address").agg(*[c.alias(n) for n, c in aggs.items()])


def basic_features(ledger: DataFrame, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """``address`` plus the sixteen basic features for every address in the ledger."""
    return aggregate_legs(address_legs(ledger), basic_feature_aggs(chain))


def basic_features_of(
    ledger: DataFrame, addresses: DataFrame, chain: Chain = DEFAULT_CHAIN
) -> DataFrame:
    """Basic features of the given addresses (column ``address``) only: the others' legs are
    dropped before anything is grouped."""
    legs = split_hot_join(address_legs(ledger), addresses, "address", "address", how="left_semi")
    return aggregate_legs(legs, basic_feature_aggs(chain))


def window_basic_features(ledger: DataFrame, start, end, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """Basic features over the rows with ``start <= ts < end`` only."""
    ts = F.col("ts")
    inside = ledger.where((ts >= utc_instant(start)) & (ts < utc_instant(end)))
    return basic_features(inside, chain)


def total_transactions(ledger: DataFrame) -> DataFrame:
    """Legs per address: rows sent plus rows received; a self-transfer counts twice."""
    return aggregate_legs(
        address_legs(ledger), {"total_transactions": F.count(F.lit(1)).cast("bigint")}
    )


def received_count(ledger: DataFrame) -> DataFrame:
    """Rows received per receiver (rows, not distinct senders)."""
    return (
        ledger.where(F.col("dst").isNotNull())
        .groupBy(F.col("dst").alias("address"))
        .agg(F.count(F.lit(1)).alias("received_count"))
    )


def sent_count(ledger: DataFrame) -> DataFrame:
    """Rows sent per sender, contract creations included."""
    return ledger.groupBy(F.col("src").alias("address")).agg(
        F.count(F.lit(1)).alias("sent_count")
    )


def degrees(ledger: DataFrame) -> DataFrame:
    """In- and out-degree of every address, counting parallel transfers."""
    return aggregate_legs(
        address_legs(ledger),
        {"in_degree": _count_if(_in()), "out_degree": _count_if(_out())},
    )


def distinct_senders(ledger: DataFrame) -> DataFrame:
    """Distinct senders per receiver.

    Spark plans the distinct count as two aggregations, the first keyed by
    (receiver, sender), so a hot receiver is spread over many tasks.
    """
    return (
        ledger.where(F.col("dst").isNotNull())
        .groupBy(F.col("dst").alias("address"))
        .agg(F.count_distinct("src").alias("distinct_senders"))
    )


def distinct_receivers(ledger: DataFrame) -> DataFrame:
    """Distinct non-NULL receivers per sender; 0 for a sender that only created contracts."""
    return ledger.groupBy(F.col("src").alias("address")).agg(
        F.count_distinct("dst").alias("distinct_receivers")
    )


def contracts_created(ledger: DataFrame, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """Contract creations per creating address."""
    return (
        ledger.where(F.col("tx_type") == chain.create_contract)
        .groupBy(F.col("src").alias("address"))
        .agg(F.count(F.lit(1)).alias("contracts_created"))
    )


def _side_value_stats(ledger: DataFrame, side: str, tx_type: str, prefix: str) -> DataFrame:
    party = F.col(side)
    rows = ledger.where((F.col("tx_type") == tx_type) & party.isNotNull())
    stats = _value_stats(prefix, F.lit(True))
    return rows.groupBy(party.alias("address")).agg(*[c.alias(n) for n, c in stats.items()])


def received_value_stats(ledger: DataFrame, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """Min, max, mean and total native value per receiver."""
    return _side_value_stats(ledger, "dst", chain.native, "received")


def sent_value_stats(ledger: DataFrame, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """Min, max, mean and total native value per sender."""
    return _side_value_stats(ledger, "src", chain.native, "sent")


def contract_value_stats(ledger: DataFrame, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """Min, max, mean and total value per sender over ``toContract`` rows."""
    return _side_value_stats(ledger, "src", chain.to_contract, "to_contract")


# ---------------------------------------------------------------- timing features

def _t() -> Column:
    return epoch_seconds("ts")


def _gap_where(cond: Column) -> Column:
    return mean_gap_seconds(F.when(cond, _t()))


def _span_where(cond: Column) -> Column:
    t = F.when(cond, _t())
    return zero_if_null(F.max(t) - F.min(t)).cast("bigint")


def _token_with_contract(chain: Chain) -> Column:
    return (
        _type_is(chain.token)
        & (F.col("own_type") == "normal")
        & (F.col("peer_type") == "contract")
    )


def time_feature_aggs(chain: Chain = DEFAULT_CHAIN) -> dict[str, Column]:
    """The six timing features as aggregates over legs; legs without a time are ignored."""
    return {
        "sent_gap_s": _gap_where(_out() & _type_is(chain.native)),
        "received_gap_s": _gap_where(_in() & _type_is(chain.native)),
        "active_span_s": _span_where(_type_is(chain.native)),
        "token_sent_gap_s": _gap_where(_out() & _type_is(chain.token)),
        "token_received_gap_s": _gap_where(_in() & _type_is(chain.token)),
        "token_contract_gap_s": _gap_where(_token_with_contract(chain)),
    }


def time_features(ledger: DataFrame, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """``address`` plus the six timing features for every address in the ledger."""
    return aggregate_legs(address_legs(ledger), time_feature_aggs(chain))


def _timed_legs(ledger: DataFrame, cond: Column) -> DataFrame:
    return address_legs(ledger).where(cond & F.col("ts").isNotNull())


def sent_gap(ledger: DataFrame, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """Mean whole seconds between an address's native sends."""
    legs = _timed_legs(ledger, _out() & _type_is(chain.native))
    return aggregate_legs(legs, {"sent_gap_s": mean_gap_seconds(_t())})


def received_gap(ledger: DataFrame, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """Mean whole seconds between an address's native receipts."""
    legs = _timed_legs(ledger, _in() & _type_is(chain.native))
    return aggregate_legs(legs, {"received_gap_s": mean_gap_seconds(_t())})


def active_span(ledger: DataFrame, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """Seconds from an address's first to its last native transfer, either direction."""
    legs = _timed_legs(ledger, _type_is(chain.native))
    return aggregate_legs(legs, {"active_span_s": (F.max(_t()) - F.min(_t())).cast("bigint")})


def token_sent_gap(ledger: DataFrame, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """Mean whole seconds between an address's token sends, any coin."""
    legs = _timed_legs(ledger, _out() & _type_is(chain.token))
    return aggregate_legs(legs, {"token_sent_gap_s": mean_gap_seconds(_t())})


def token_received_gap(ledger: DataFrame, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """Mean whole seconds between an address's token receipts, any coin."""
    legs = _timed_legs(ledger, _in() & _type_is(chain.token))
    return aggregate_legs(legs, {"token_received_gap_s": mean_gap_seconds(_t())})


def token_contract_gap(ledger: DataFrame, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """Mean whole seconds between a normal account's token transfers with contracts."""
    legs = _timed_legs(ledger, _token_with_contract(chain))
    return aggregate_legs(legs, {"token_contract_gap_s": mean_gap_seconds(_t())})


_DAY_S = 86400


def forwarding_delay(ledger: DataFrame, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """``address, receipts, forwarded, avg_delay_s``: for every receiver of native coin, its
    receipts, those followed by a native send in the same second or later, and the mean whole
    seconds until the first such send (0 if there is none). Transfers to oneself don't count.

    The moves are first counted per second. The next send is then looked for inside each day,
    and receipts left over wait for the first send of a later day, found among one row per
    address and day. So the busiest address is spread over as many groups as it has days.
    """
    moves = ledger.where(
        _type_is(chain.native) & F.col("ts").isNotNull() & (F.col("src") != F.col("dst"))
    )
    seconds = (
        address_legs(moves)
        .groupBy("address", _t().alias("t"))
        .agg(_count_if(_in()).alias("received"), F.bool_or("is_out").alias("sends"))
        .withColumn("day", F.floor(F.col("t") / _DAY_S))
    )
    onwards = Window.partitionBy("address", "day").orderBy(F.col("t").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sent_at = F.when(F.col("sends"), F.col("t"))
    next_send = F.col("next_send")
    received = F.col("received")
    day_end = (F.col("day") + 1) * _DAY_S
    days = (
        seconds.withColumn("next_send", F.min(sent_at).over(onwards))
        .groupBy("address", "day")
        .agg(
            F.sum("received").alias("received"),
            F.min(sent_at).alias("first_send"),
            F.sum(F.when(next_send.isNotNull(), received).otherwise(0)).alias("same_day"),
            F.sum(F.when(next_send.isNotNull(), received * (next_send - F.col("t"))).otherwise(0)).alias("delay"),
            F.sum(F.when(next_send.isNull(), received).otherwise(0)).alias("waiting"),
            F.sum(F.when(next_send.isNull(), received * (day_end - F.col("t"))).otherwise(0)).alias("to_day_end"),
        )
    )
    later = Window.partitionBy("address").orderBy(F.col("day").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_send = F.col("later_send")
    waited = F.col("to_day_end") + F.col("waiting") * (later_send - day_end)
    return (
        days.withColumn("later_send", F.min("first_send").over(later))
        .groupBy("address")
        .agg(
            F.sum("received").alias("receipts"),
            F.sum(
                F.col("same_day") + F.when(later_send.isNotNull(), F.col("waiting")).otherwise(0)
            ).alias("forwarded"),
            F.sum(F.col("delay") + F.when(later_send.isNotNull(), waited).otherwise(0)).alias("_delay"),
        )
        .where(F.col("receipts") > 0)
        .select(
            "address",
            "receipts",
            "forwarded",
            F.when(F.col("forwarded") > 0, F.expr("_delay div forwarded"))
            .otherwise(0)
            .cast("bigint")
            .alias("avg_delay_s"),
        )
    )


# ---------------------------------------------------------------- the wide table

def wide_features(ledger: DataFrame, registry, chain: Chain = DEFAULT_CHAIN) -> DataFrame:
    """The wide feature table: basic features, per-token sums sent to contracts, sent and
    received (registry order), timing features, then in- and out-degree. It takes one grouping,
    or a second one for the tokens if there are many.
    """
    from ledgerlens.operators import tokens as tok

    legs = tok.with_token_index(address_legs(ledger), registry)
    basic = basic_feature_aggs(chain)
    others = time_feature_aggs(chain) | {"in_degree": _count_if(_in()), "out_degree": _count_if(_out())}
    if len(registry) <= tok.FEW_TOKENS:
        return aggregate_legs(legs, basic | tok.token_leg_aggs(registry) | others)
    sums = tok.sums_in_columns(legs, registry, tok.leg_sums())
    return aggregate_legs(legs, basic | others).join(sums, "address").select(
        "address", *basic, *[c for c in sums.columns if c != "address"], *others
    )


def assemble_features(universe: DataFrame, *tables: DataFrame) -> DataFrame:
    """Left-join per-address tables (each keyed by ``address``) onto ``universe`` and put 0
    where an address has no row. For tables computed separately; features computed here
    come from one grouping and need no joins."""
    out = universe.select("address")
    for t in tables:
        out = out.join(t, "address", "left")
    return out.fillna(0)


# ---------------------------------------------------------------- derived lookups

def nonzero_feature_addresses(features: DataFrame, feature: str = "contracts_created") -> DataFrame:
    """Addresses whose chosen feature is not 0, with its value as a double."""
    if feature not in BASIC_FEATURES:
        raise ValueError(f"unknown feature {feature!r}; expected one of {BASIC_FEATURES}")
    return features.where(F.col(feature) != 0).select(
        "address", F.col(feature).cast("double").alias("value")
    )


def top_active_addresses(totals: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` addresses with most legs, ties by address, numbered from 1.

    A top-k: each task keeps its own best ``n`` before the final merge. The numbering
    window has no partition key on purpose: it only ever sees those ``n`` rows.
    """
    top = totals.orderBy(F.col("total_transactions").desc(), F.col("address").asc()).limit(n)
    order = Window.orderBy(F.col("total_transactions").desc(), F.col("address").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("position"),
        "address",
        "total_transactions",
    )
