"""Token registry and per-token operators.

Where each token becomes an output column, the registry is read to the driver once, behind a
size check. Ledger rows are tagged with their contract's position by a literal map lookup
inside the projection: no join, and the per-token sums are conditional aggregates that share
one grouping with everything else. Where each token becomes rows, the registry is joined and
may have any size. Two symbols on one contract both get its transfers, and one symbol with
several contracts gets those of all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import fold_case, zero_if_null
from ledgerlens.operators.ledger import DEFAULT_CHAIN, Chain, address_legs
from ledgerlens.operators.skew import broadcast_if_small, split_hot_join

# A registry becomes one output column per token and direction, and no file format takes more.
MAX_REGISTRY_TOKENS = 10_000
# With more tokens, sums are made per address and token before they become columns: a sum per
# column would look at every ledger row once for each token.
FEW_TOKENS = 100


@dataclass(frozen=True)
class Token:
    rank: int
    symbol: str
    address: str

    @property
    def column(self) -> str:
        return self.symbol.lower()


def load_registry(tokens: DataFrame, max_tokens: int = MAX_REGISTRY_TOKENS) -> list[Token]:
    """Registry entries in rank order, contract addresses lower-cased.

    At most ``max_tokens`` rows are ever brought to the driver: more would also mean more
    output columns than any feature table should have.
    """
    rows = (
        tokens.select("rank", "symbol", fold_case("contract_address").alias("address"))
        .orderBy("rank", "symbol")
        .limit(max_tokens + 1)
        .collect()
    )
    if len(rows) > max_tokens:
        raise ValueError(f"token registry has more than {max_tokens} entries")
    registry: list[Token] = []
    seen: set[tuple[str, str]] = set()
    for r in rows:
        if r["address"] is None or (r["address"], r["symbol"]) in seen:
            continue
        seen.add((r["address"], r["symbol"]))
        registry.append(Token(int(r["rank"]), r["symbol"], r["address"]))
    return registry


def registry_symbols(tokens: DataFrame) -> DataFrame:
    """``address, symbol``: the distinct registry entries, addresses lower-cased."""
    return (
        tokens.select(fold_case("contract_address").alias("address"), "symbol")
        .where(F.col("address").isNotNull())
        .distinct()
    )


def _positions(registry: list[Token]) -> dict[str, int]:
    """A number for each contract of the registry."""
    return {address: i for i, address in enumerate(dict.fromkeys(t.address for t in registry))}


def _column_positions(registry: list[Token]) -> dict[str, list[int]]:
    """For each token's column name, in rank order, the positions of its contracts."""
    positions = _positions(registry)
    columns: dict[str, list[int]] = {}
    for t in registry:
        columns.setdefault(t.column, []).append(positions[t.address])
    return columns


def token_index(registry: list[Token], coin: Column | str = "coin") -> Column:
    """Position of a lower-cased coin among the registry's contracts, NULL when it is not
    registered."""
    c = F.col(coin) if isinstance(coin, str) else coin
    if not registry:
        return F.lit(None).cast("int")
    pairs = []
    for address, i in _positions(registry).items():
        pairs += [F.lit(address), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), c)


def token_symbol(registry: list[Token], coin: Column | str = "coin") -> Column:
    """Registry symbol of a lower-cased coin (the best-ranked one of its contract), NULL when
    it is not registered."""
    c = F.col(coin) if isinstance(coin, str) else coin
    if not registry:
        return F.lit(None).cast("string")
    symbols: dict[str, str] = {}
    for t in registry:
        symbols.setdefault(t.address, t.symbol)
    pairs = [F.lit(text) for entry in symbols.items() for text in entry]
    return F.try_element_at(F.create_map(*pairs), c)


def filter_tokens(ledger: DataFrame, registry: list[Token]) -> DataFrame:
    """Rows whose coin is a registered token, whatever their type."""
    return ledger.where(token_index(registry).isNotNull())


def map_token_symbols(ledger: DataFrame, registry: list[Token]) -> DataFrame:
    """``coin`` replaced by the registry symbol for registered tokens, other values kept."""
    return ledger.withColumn("coin", F.coalesce(token_symbol(registry), F.col("coin")))


def with_token_index(rows: DataFrame, registry: list[Token]) -> DataFrame:
    """``rows`` with ``token_idx``, see ``token_index``."""
    if len(registry) <= FEW_TOKENS:
        return rows.withColumn("token_idx", token_index(registry))
    positions = rows.sparkSession.createDataFrame(
        list(_positions(registry).items()), "_contract string, token_idx int"
    )
    return rows.join(F.broadcast(positions), F.col("coin") == F.col("_contract"), "left").drop("_contract")


def _per_token_sums(registry: list[Token], cond: Column, suffix: str, value: Column) -> dict[str, Column]:
    idx = F.col("token_idx")
    return {
        f"{column}_{suffix}": zero_if_null(F.sum(F.when(cond & idx.isin(contracts), value))).cast("double")
        for column, contracts in _column_positions(registry).items()
    }


def sums_in_columns(
    rows: DataFrame, registry: list[Token], sums: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """``address`` and a column per token and sum: for each suffix in ``sums``, the total of its
    value over the rows that meet its condition. ``rows`` have ``address`` and ``token_idx``."""
    if len(registry) <= FEW_TOKENS:
        aggs = {}
        for suffix, (cond, value) in sums.items():
            aggs.update(_per_token_sums(registry, cond, suffix, value))
        return rows.groupBy("address").agg(*[c.alias(n) for n, c in aggs.items()])
    per_token = rows.groupBy("address", "token_idx").agg(
        *[F.sum(F.when(cond, value)).alias(suffix) for suffix, (cond, value) in sums.items()]
    )

    def by_token(suffix: str) -> Column:
        known = F.when(F.col("token_idx").isNotNull(), F.struct("token_idx", suffix))
        return F.map_from_entries(F.collect_list(known)).alias(suffix)

    held = per_token.groupBy("address").agg(*[by_token(suffix) for suffix in sums])

    def total(suffix: str, contracts: list[int]) -> Column:
        first, *others = [zero_if_null(F.try_element_at(suffix, F.lit(i))) for i in contracts]
        return sum(others, first).cast("double")

    return held.select(
        "address",
        *[
            total(suffix, contracts).alias(f"{column}_{suffix}")
            for suffix in sums
            for column, contracts in _column_positions(registry).items()
        ],
    )


def _tagged(ledger: DataFrame, registry: list[Token], party: str) -> DataFrame:
    """Rows of registered tokens, with one of their parties as ``address``."""
    rows = with_token_index(ledger, registry).where(F.col("token_idx").isNotNull())
    return rows.withColumn("address", F.col(party))


def token_sent_to_contract(ledger: DataFrame, registry: list[Token]) -> DataFrame:
    """Per sender, the total of each registered token sent to a contract."""
    rows = _tagged(ledger, registry, "src").where(F.col("dst_type") == "contract")
    return sums_in_columns(rows, registry, {"sent_to_contract": (F.lit(True), F.col("value"))})


def token_sent(ledger: DataFrame, registry: list[Token]) -> DataFrame:
    """Per sender, the total of each registered token sent."""
    rows = _tagged(ledger, registry, "src")
    return sums_in_columns(rows, registry, {"sent": (F.lit(True), F.col("value"))})


def token_received(ledger: DataFrame, registry: list[Token]) -> DataFrame:
    """Per receiver, the total of each registered token received."""
    rows = _tagged(ledger, registry, "dst").where(F.col("dst").isNotNull())
    return sums_in_columns(rows, registry, {"received": (F.lit(True), F.col("value"))})


def _signed_value() -> Column:
    return F.when(F.col("is_out"), -F.col("value")).otherwise(F.col("value"))


def _is_native_flow(chain: Chain) -> Column:
    return F.col("tx_type").isin(chain.native, chain.to_contract)


def token_balances(
    ledger: DataFrame, registry: list[Token], chain: Chain = DEFAULT_CHAIN
) -> DataFrame:
    """Net flow (received minus sent) per address of each registered token and of the
    native coin, within the ledger; fees and opening balances are not known."""
    legs = with_token_index(address_legs(ledger), registry)
    legs = legs.where(F.col("token_idx").isNotNull() | _is_native_flow(chain))
    native = zero_if_null(F.sum(F.when(_is_native_flow(chain), _signed_value()))).cast("double")
    if len(registry) <= FEW_TOKENS:
        sums = _per_token_sums(registry, F.lit(True), "balance", _signed_value())
        sums["native_balance"] = native
        return legs.groupBy("address").agg(*[c.alias(n) for n, c in sums.items()])
    tokens = sums_in_columns(legs, registry, {"balance": (F.lit(True), _signed_value())})
    return tokens.join(legs.groupBy("address").agg(native.alias("native_balance")), "address")


def _with_symbol(ledger: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rows of registered tokens with their ``symbol``, once per symbol of the contract."""
    return split_hot_join(ledger, symbols, "coin", "address")


def registered_token_transfers(ledger: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rows of registered tokens, the token named by its registry symbol (see
    ``registry_symbols``)."""
    rows = ledger.select("ts", "src", "dst", "coin", "value", "tx_hash", "tx_type")
    return _with_symbol(rows, symbols).select(
        "ts", "src", "dst", "symbol", "value", "tx_hash", "tx_type"
    )


def unregistered_token_activity(
    ledger: DataFrame, symbols: DataFrame, chain: Chain = DEFAULT_CHAIN
) -> DataFrame:
    """Activity per token contract that appears in token transfers but not in the registry."""
    rows = ledger.where((F.col("tx_type") == chain.token) & F.col("coin").isNotNull()).select(
        "ts", "src", "dst", "coin", "value"
    )
    rows = split_hot_join(
        rows, symbols.select("address").distinct(), "coin", "address", how="left_anti"
    )
    return rows.groupBy("coin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("src").alias("senders"),
        F.count_distinct("dst").alias("receivers"),
        zero_if_null(F.sum("value")).cast("double").alias("total_value"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def utc_day(ts: Column | str = "ts") -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def token_daily_volume(ledger: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per UTC day and registered token: rows, volume and distinct senders and receivers."""
    timed = ledger.where(F.col("ts").isNotNull()).select("ts", "src", "dst", "coin", "value")
    rows = _with_symbol(timed, symbols)
    return rows.groupBy(utc_day("ts").alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("value").alias("volume"),
        F.count_distinct("src").alias("senders"),
        F.count_distinct("dst").alias("receivers"),
    )


NATIVE_ASSET = "native"


def balance_history(
    ledger: DataFrame, symbols: DataFrame, chain: Chain = DEFAULT_CHAIN
) -> DataFrame:
    """``address, asset, day, change, balance``: the net flow of each address in the native
    coin and in each registered token on every UTC day it moved any, and the running sum.

    Rows without a time are left out. The rows are reduced to days before they are put in
    order, so even the busiest address has only one row per asset and day to sum up.
    """
    of_contract = symbols.groupBy(F.col("address").alias("_contract")).agg(
        F.collect_set("symbol").alias("_symbols")
    )
    legs = address_legs(ledger.where(F.col("ts").isNotNull())).join(
        broadcast_if_small(of_contract), F.col("coin") == F.col("_contract"), "left"
    )
    none = F.array().cast("array<string>")
    native = F.when(_is_native_flow(chain), F.array(F.lit(NATIVE_ASSET))).otherwise(none)
    daily = (
        legs.select(
            "address",
            F.explode(F.concat(F.coalesce("_symbols", none), native)).alias("asset"),
            utc_day("ts").alias("day"),
            _signed_value().alias("_flow"),
        )
        .groupBy("address", "asset", "day")
        .agg(F.coalesce(F.sum("_flow"), F.lit(0.0)).alias("_net"))
    )
    so_far = Window.partitionBy("address", "asset").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "address",
        "asset",
        "day",
        F.round("_net", 6).alias("change"),
        F.round(F.sum("_net").over(so_far), 6).alias("balance"),
    )


def leg_sums() -> dict[str, tuple[Column, Column]]:
    """What is summed per token over legs: sent to contracts, sent and received."""
    out = F.col("is_out")
    value = F.col("value")
    return {
        "sent_to_contract": (out & (F.col("peer_type") == "contract"), value),
        "sent": (out, value),
        "received": (~out, value),
    }


def token_leg_aggs(registry: list[Token]) -> dict[str, Column]:
    """``leg_sums`` as aggregates over legs that carry ``token_idx``; used to build the wide
    feature table in one grouping."""
    aggs: dict[str, Column] = {}
    for suffix, (cond, value) in leg_sums().items():
        aggs.update(_per_token_sums(registry, cond, suffix, value))
    return aggs
