"""Delivered hourly weather and air-quality rows -> one clean row per site and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasol.functions.columns import missing_to_null

WEATHER_MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "dewpoint_2m",
    "wind_speed_10m",
    "wind_direction_10m",
    "surface_pressure",
    "cloud_cover",
    "cloud_cover_low",
    "cloud_cover_mid",
    "cloud_cover_high",
    "total_column_integrated_water_vapour",
    "precipitation",
    "ghi_openmeteo",
    "dni_openmeteo",
    "dhi_openmeteo",
    "sunshine_duration",
]
AIR_QUALITY_MEASURES = ["aerosol_optical_depth", "dust", "pm10", "pm2_5", "uv_index"]
CLEAN_COLUMNS = ["site_id", "ts", *WEATHER_MEASURES, "is_day", *AIR_QUALITY_MEASURES]


def clean_weather(raw: DataFrame) -> DataFrame:
    """Deduplicate deliveries: the latest ``fetched_at`` per (site_id, ts) wins; -999 and NaN become NULL.

    Two hash aggregates, both combined map-side before their shuffle: first one row per
    delivery time (``max`` of each column, so among deliveries sharing a ``fetched_at``
    a present value beats a NULL and the larger of two values wins; exact copies become
    one row), then per (site_id, ts) the values of the latest delivery (``max_by``).  The
    result never depends on delivery order.
    """
    measures = [*WEATHER_MEASURES, "is_day", *AIR_QUALITY_MEASURES]
    cleaned = raw.select(
        "site_id",
        "ts",
        "fetched_at",
        *[missing_to_null(c).alias(c) if c != "is_day" else F.col(c) for c in measures],
    )
    per_delivery = cleaned.groupBy("site_id", "ts", "fetched_at").agg(*[F.max(c).alias(c) for c in measures])
    latest = per_delivery.groupBy("site_id", "ts").agg(*[F.max_by(c, "fetched_at").alias(c) for c in measures])
    return latest.select(*CLEAN_COLUMNS)


def write_by_site(df: DataFrame, path: str) -> None:
    """Write a cleaned table partitioned by site (one folder per site)."""
    df.repartition("site_id").write.mode("overwrite").partitionBy("site_id").parquet(path)
