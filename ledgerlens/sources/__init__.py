"""Readers of the raw exports and writers of result tables."""

from ledgerlens.sources.sinks import checkpoint_dir, new_run_dir, output_root, write_table
from ledgerlens.sources.tables import (
    SchemaMismatch,
    load,
    read_legacy_transfers,
    read_tokens,
    read_transfers,
    read_watchlist,
    table_path,
)

__all__ = [
    "SchemaMismatch",
    "checkpoint_dir",
    "load",
    "new_run_dir",
    "output_root",
    "read_legacy_transfers",
    "read_tokens",
    "read_transfers",
    "read_watchlist",
    "table_path",
    "write_table",
]
