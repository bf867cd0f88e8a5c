"""Column expressions shared by the operators."""

from ledgerlens.functions.columns import (
    BLOCK_TIME_FORMAT,
    epoch_seconds,
    fold_case,
    mean_gap_seconds,
    parse_block_time,
    seeded_hash,
    zero_if_null,
)

__all__ = [
    "BLOCK_TIME_FORMAT",
    "epoch_seconds",
    "fold_case",
    "mean_gap_seconds",
    "parse_block_time",
    "seeded_hash",
    "zero_if_null",
]
