"""Bounded training samples and fold columns shared by the trained operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo `folds` (-1 for a null key)."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(-1))


def hash_share(key: str, share: float, seed: int = 0) -> Column:
    """True for about `share` of all keys, always the same ones for a given seed.

    The whole 64-bit hash counts, so that a bounded sample of a very large table is not empty.
    """
    if share >= 1:
        return F.lit(True)
    return F.xxhash64(F.col(key), F.lit(seed)) < hash_limit(share)


def hash_limit(share: float) -> int:
    """The signed 64-bit number with `share` of all such numbers below it."""
    return int(share * 2**64) - 2**63


def share_for(frame: DataFrame, limit: int) -> float:
    """The share of rows that leaves about `limit` of them (1.0 for smaller tables)."""
    rows = frame.count()
    return min(1.0, limit / rows) if rows else 1.0
