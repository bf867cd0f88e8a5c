"""Join helpers that stay balanced when one key holds a large share of the rows.

Two tools:

- ``broadcast_if_small``: broadcast a side only after measuring its rows and bytes, with the
  ordinary shuffle join as the fallback beyond the limits.
- ``split_hot_join``: an equi-join whose big side is skewed on the key. Every key with more
  than ``rows_per_task`` rows is salted in proportion to its weight. There are at most
  ``rows / rows_per_task`` such keys, which bounds the broadcast of their salt counts. One
  shuffle of the big side. Spark's adaptive skew handling stays on as a second line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.sinks import cut_lineage

# Session settings that tune the helpers; the defaults suit a large cluster.
BROADCAST_ROWS_CONF = "spark.ledgerlens.broadcastRowLimit"
BROADCAST_BYTES_CONF = "spark.ledgerlens.broadcastByteLimit"
ROWS_PER_TASK_CONF = "spark.ledgerlens.rowsPerTask"
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 512 * 1024 * 1024
DEFAULT_ROWS_PER_TASK = 2_000_000
# A side whose estimated size exceeds its row limit times this many bytes is not counted.
MAX_ROW_BYTES = 4096


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def broadcast_byte_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: its texts, and 8 for every other plain value."""
    width = F.lit(0)
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            width = width + F.coalesce(F.octet_length(c), F.lit(0)) + 8
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            width = width + F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)) + 8
        else:
            width = width + 8
    return width


_CHECKED = "_ledgerlens_fits_broadcast"


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and the session's limit of bytes.

    Catalyst's size estimate is consulted first: a side estimated far beyond the limit is
    rejected without running it. Otherwise at most ``max_rows + 1`` rows are measured. The
    answer is remembered on the DataFrame object, so a table joined several times is
    checked once.
    """
    limit = broadcast_row_limit(df.sparkSession) if max_rows is None else max_rows
    known = getattr(df, _CHECKED, None)
    if known is not None and known[0] == limit:
        return known[1]
    if estimated_bytes(df) > limit * MAX_ROW_BYTES:
        # Catalyst's estimate already rules it out: no need to compute the side to count it.
        fits = False
    else:
        rows, size = (
            df.limit(limit + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(df)), F.lit(0)))
        ).first()
        fits = rows <= limit and size <= broadcast_byte_limit(df.sparkSession)
    setattr(df, _CHECKED, (limit, fits))
    return fits


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (an upper bound for file scans and aggregates)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if isinstance(size, int) else int(size.toString())


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its row count is within the limit, else unchanged
    (the join then shuffles both sides)."""
    if not fits_broadcast(df, max_rows):
        return df
    hinted = F.broadcast(df)
    setattr(hinted, _CHECKED, getattr(df, _CHECKED))
    return hinted


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def heavy_keys(weights: DataFrame, key: str, weight: str) -> DataFrame:
    """``(key, weight)`` of every key heavier than ``rows_per_task``."""
    return weights.where(F.col(weight) > rows_per_task(weights.sparkSession)).select(
        key, F.col(weight).cast("bigint").alias("weight")
    )


def heavy_values(rows: DataFrame, column: str, key: str) -> DataFrame:
    """``heavy_keys`` of the values of a column, named ``key``: counted in one pass over
    ``rows`` and stored, so that joins given the result don't count again."""
    counts = (
        rows.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(key))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return cut_lineage(heavy_keys(counts, key, "n"))


def split_hot_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    hot: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Equi-join ``big.big_key == small.small_key`` that stays balanced when a few keys hold
    most of ``big``.

    If ``small`` fits the broadcast limit it is simply broadcast. Otherwise the join is
    salted: ``hot`` lists the keys with more than ``rows_per_task`` rows and their weight
    (their number of ``big`` rows, or an upper bound), see ``heavy_keys``; by default the
    keys of ``big`` are counted, which reads it once more. A hot key gets ``ceil(weight / rows_per_task)`` salts; its ``big`` rows are spread over
    them by a hash of the whole row (deterministic, so a retried task gets the same rows),
    and its ``small`` rows are repeated once per salt. Both sides then shuffle once on
    ``(key, salt)``, ``big`` is read once, and no task gets more than about
    ``rows_per_task`` rows of one key. The replicated part of ``small`` is bounded by the
    total weight over ``rows_per_task``.

    ``how`` is ``inner``, ``left_semi`` or ``left_anti`` (a hot key's ``small`` rows are in
    every salt, so existence is decided exactly). The output has ``big``'s columns, then
    (inner) ``small``'s other columns.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError("split_hot_join supports inner, left_semi and left_anti joins")
    key = "_split_join_key"
    keyed = small.withColumnRenamed(small_key, key)
    if fits_broadcast(small):
        out = big.join(F.broadcast(keyed), F.col(big_key) == F.col(key), how)
        return out if how != "inner" else out.drop(key)

    spark = big.sparkSession
    if hot is None:
        hot = heavy_values(big, big_key, small_key)
    salts = F.broadcast(
        hot.select(
            F.col(small_key).alias(key),
            F.greatest(F.lit(1), F.ceil(F.col("weight") / F.lit(rows_per_task(spark))))
            .cast("int")
            .alias("_salts"),
        )
    )
    big_salted = (
        big.join(salts, F.col(big_key) == F.col(key), "left")
        .withColumn(
            "_salt",
            F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col("_salts")).cast("int")
            ),
        )
        .drop(key, "_salts")
    )
    small_salted = (
        keyed.join(salts, key, "left")
        .withColumn(
            "_salt_s",
            F.explode(
                F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(
                    F.sequence(F.lit(0), F.col("_salts") - 1)
                )
            ),
        )
        .drop("_salts")
    )
    cond = (F.col(big_key) == F.col(key)) & (F.col("_salt") == F.col("_salt_s"))
    out = big_salted.join(small_salted, cond, how).drop("_salt")
    return out if how != "inner" else out.drop(key, "_salt_s")
