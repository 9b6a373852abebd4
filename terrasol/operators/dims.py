"""Joining facts to dimension tables with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) shipped to every task; above it the planner picks a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def broadcast_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after counting it under ``max_rows``.

    Dimensions (sites, devices, crop tables, model coefficient tables) are small but
    grow with the fleet; the count is a cheap metadata-level action for a plain scan.
    Above the bound the plain DataFrame is returned and Spark (with AQE) chooses a
    shuffled join instead.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def site_dim(sites: DataFrame, *cols: str) -> DataFrame:
    """The site columns a job needs, ready for a broadcast join."""
    return broadcast_small(sites.select("site_id", *cols))


def plant_sites(sites: DataFrame) -> DataFrame:
    """Sites that are solar plants (panel count given)."""
    return sites.filter(F.col("panels").isNotNull())
