"""Keeping one row per key by an explicit arrival order, as hash aggregates combined map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], arrival: str) -> DataFrame:
    """One row per key: the row with the smallest ``arrival`` value (an arrival id, unique within a key).

    Every other column is taken from that row with ``min_by``, so the whole job is one
    partial and one final hash aggregate; input partitioning and order do not matter.
    """
    rest = [c for c in df.columns if c not in keys and c != arrival]
    out = df.groupBy(*keys).agg(F.min(arrival).alias(arrival), *[F.min_by(c, arrival).alias(c) for c in rest])
    return out.select(*df.columns)


def keep_last(df: DataFrame, keys: list[str], arrival: str) -> DataFrame:
    """One row per key: the row with the largest ``arrival`` value (the latest delivery wins)."""
    rest = [c for c in df.columns if c not in keys and c != arrival]
    out = df.groupBy(*keys).agg(F.max(arrival).alias(arrival), *[F.max_by(c, arrival).alias(c) for c in rest])
    return out.select(*df.columns)
