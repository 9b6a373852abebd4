"""Satellite irradiance rows (primary source) and point-API payloads (fallback source)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasol.functions.columns import nan_to_null

# Input column -> clean column, in output order.
RADIATION_RENAMES = [
    ("ghi", "ghi_cams"),
    ("dhi", "dhi_cams"),
    ("bni", "dni_cams"),
    ("bhi", "bhi_cams"),
    ("clear_sky_ghi", "clear_sky_ghi_cams"),
    ("clear_sky_bni", "clear_sky_dni_cams"),
    ("clear_sky_dhi", "clear_sky_dhi_cams"),
    ("toa", "toa_irradiance"),
]
RADIATION_COLUMNS = ["site_id", "ts", *[new for _, new in RADIATION_RENAMES]]
# Rows below this reliability are not trusted.
MIN_RELIABILITY = 0.8


def period_end(period) -> F.Column:
    """End of an ``start/end`` observation period as a naive (solar-clock) timestamp."""
    text = F.regexp_replace(F.substring_index(period, "/", -1), "T", " ")
    return text.try_cast("timestamp_ntz")


def clean_radiation(raw: DataFrame) -> DataFrame:
    """Reliable satellite rows, one per (site_id, ts) on the solar clock.

    ``ts`` is the end of the observation period.  Rows below 0.8 reliability (or
    without one) are dropped first; where a period appears in several files the
    row of the file name that sorts first is kept, via a keyed ``min`` of a struct
    led by the file name.
    """
    rows = raw.select(
        "site_id",
        "source_file",
        period_end(F.col("observation_period")).alias("ts"),
        nan_to_null("reliability").alias("reliability"),
        *[nan_to_null(old).alias(new) for old, new in RADIATION_RENAMES],
    ).filter((F.col("reliability") >= F.lit(MIN_RELIABILITY)) & F.col("ts").isNotNull())
    values = [new for _, new in RADIATION_RENAMES]
    first = rows.groupBy("site_id", "ts").agg(F.min(F.struct("source_file", *values)).alias("r"))
    return first.select("site_id", "ts", *[F.col(f"r.{c}").alias(c) for c in values])
