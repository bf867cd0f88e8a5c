"""Typed readers for the raw Parquet exports.

Each reader checks the file's own schema against the declared one before reading, so a
missing or mistyped column fails fast on the driver (a footer read, no data scan), and then
binds columns by name, never by position.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schema as S


class SchemaMismatch(ValueError):
    """The input lacks a declared column or stores it with another type."""


def _check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name!r}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(
    spark: SparkSession, path: str, declared: T.StructType, what: str, fmt: str = "parquet"
) -> DataFrame:
    """Read ``path`` and return exactly the declared columns, bound by name."""
    df = spark.read.format(fmt).load(path)
    _check_schema(df.schema, declared, what)
    return df.select(*[f.name for f in declared.fields])


def check_files(rows: DataFrame, file_column: str, declared: T.StructType, what: str) -> None:
    """Fail if a Parquet file that ``rows`` came from lacks a declared column.

    ``file_column`` holds their ``_metadata.file_path``, which is URL-encoded. Read with a
    declared schema, a missing column is silently NULL. So only files with a column that is
    NULL throughout can be at fault, and only their footers are looked at.
    """
    names = [f.name for f in declared.fields]
    filled = rows.groupBy(file_column).agg(*[F.count(F.col(n)).alias(n) for n in names])
    suspects = filled.where(F.least(*names) == 0).select(file_column)
    for (encoded,) in suspects.toLocalIterator():
        path = unquote(encoded)
        _check_schema(rows.sparkSession.read.parquet(path).schema, declared, f"{what}, {path}")


def table_path(data_dir: str, name: str) -> str:
    """Location of a named export inside a data directory: one Parquet file or folder each."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_transfers(spark: SparkSession, path: str) -> DataFrame:
    """The raw current export, 15 declared columns."""
    return read_declared(spark, path, S.TRANSFERS, "transfers")


def read_legacy_transfers(spark: SparkSession, path: str) -> DataFrame:
    """The older 18-column export, bound by name whatever its column order."""
    return read_declared(spark, path, S.LEGACY_TRANSFERS, "legacy_transfers")


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Reported addresses, one row per report."""
    return read_declared(spark, path, S.WATCHLIST, "watchlist")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The token registry."""
    return read_declared(spark, path, S.TOKENS, "tokens")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known exports from a data directory by its table name."""
    readers = {
        "transfers": read_transfers,
        "legacy_transfers": read_legacy_transfers,
        "watchlist": read_watchlist,
        "tokens": read_tokens,
    }
    return readers[name](spark, table_path(data_dir, name))
