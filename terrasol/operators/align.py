"""Aligning radiation with weather and air quality on the solar clock, and choosing the radiation source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasol.functions.columns import round_to_hour_half_even
from terrasol.operators.dims import site_dim

# Sites within this absolute longitude are covered by the primary satellite source.
PRIMARY_MAX_ABS_LON = 65.0


def earliest_per_hour(df: DataFrame, ts: str, value_cols: list[str]) -> DataFrame:
    """Round ``ts`` to the nearest hour (half to even) and keep the earliest original row per hour.

    The input has one row per (site_id, ts), so the earliest original time is unique in
    its hour and ``min_by`` per column takes every value from that one row, in a hash
    aggregate combined map-side.
    """
    rounded = df.withColumn("hour", round_to_hour_half_even(ts))
    picked = rounded.groupBy("site_id", "hour").agg(
        F.min(ts).alias("orig"), *[F.min_by(c, F.col(ts)).alias(c) for c in value_cols]
    )
    return picked.select("site_id", F.col("hour").alias("ts"), "orig", *value_cols)


def align_sources(radiation: DataFrame, weather_solar: DataFrame, weather_cols: list[str]) -> DataFrame:
    """Radiation joined to weather and air quality on (site, rounded solar hour).

    ``radiation`` is on the solar clock already (``ts``); ``weather_solar`` carries
    ``ts_solar`` plus its UTC ``ts``, kept as ``weather_ts``.  Both sides are rounded
    to the nearest hour, halves to even, keeping the earliest original time, so each
    side has one row per (site, hour) and the join is a plain equi-join on a shared
    partitioning key.
    """
    rad_cols = [c for c in radiation.columns if c not in ("site_id", "ts")]
    rad = earliest_per_hour(radiation, "ts", rad_cols).drop("orig")
    wx = earliest_per_hour(weather_solar.withColumnRenamed("ts", "weather_ts"), "ts_solar", ["weather_ts", *weather_cols])
    return rad.join(wx.drop("orig"), ["site_id", "ts"], "inner")


def choose_radiation_source(sites: DataFrame, radiation: DataFrame) -> DataFrame:
    """Per site: primary if |lon| <= 65 and it has reliable satellite rows, else fallback."""
    counts = radiation.groupBy("site_id").agg(F.count(F.lit(1)).alias("primary_rows"))
    out = sites.select("site_id", "name", "lat", "lon", "altitude", "climate", "region").join(counts, "site_id", "left")
    out = out.withColumn("primary_rows", F.coalesce("primary_rows", F.lit(0)).cast("long"))
    primary = (F.abs("lon") <= F.lit(PRIMARY_MAX_ABS_LON)) & (F.col("primary_rows") > 0)
    return out.withColumn(
        "radiation_source", F.when(primary, F.lit("primary")).otherwise(F.lit("fallback"))
    ).select("site_id", "name", "lat", "lon", "altitude", "climate", "region", "radiation_source", "primary_rows")


def attach_sites(df: DataFrame, sites: DataFrame, *cols: str) -> DataFrame:
    """Attach site attributes to a fact table by a checked broadcast join."""
    return df.join(site_dim(sites, *cols), "site_id", "inner")
