"""Landed CSV files: satellite irradiance exports with a commented header, and weather exports.

Both readers scan whole folders of files in parallel (one Spark text or CSV scan),
so the number of files and sites only changes how many tasks run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasol.operators.dims import broadcast_small

# The commented header line of a satellite irradiance export starts with this text.
RADIATION_HEADER_PREFIX = "# Observation period"
# Export header name -> raw column name (the layout of the landed radiation table).
RADIATION_CSV_COLUMNS = [
    ("Observation period", "observation_period"),
    ("TOA", "toa"),
    ("Clear sky GHI", "clear_sky_ghi"),
    ("Clear sky DHI", "clear_sky_dhi"),
    ("Clear sky BNI", "clear_sky_bni"),
    ("GHI", "ghi"),
    ("BHI", "bhi"),
    ("DHI", "dhi"),
    ("BNI", "bni"),
    ("Reliability", "reliability"),
]


def _whole_lines(spark: SparkSession, path: str, separator: str, is_header) -> tuple[DataFrame, DataFrame]:
    """Data lines of every file below ``path`` beside their file's header names, and damaged lines with their file.

    A line is damaged if it has more or fewer fields than the header.  Files without a header and lines that are
    blank or start with ``#`` are skipped.  ``_order`` follows the lines of a file.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("_order"),
    )
    lines = lines.withColumn("_fields", F.transform(F.split(F.regexp_replace("line", r"^#\s*", ""), separator), lambda f: F.trim(f)))
    headers = lines.filter(is_header).groupBy("source_file").agg(F.min_by("_fields", "_order").alias("_names"))
    data = lines.filter(~is_header & ~F.col("line").startswith("#") & (F.trim("line") != ""))
    data = data.join(broadcast_small(headers), "source_file", "inner")
    whole = F.size("_fields") == F.size("_names")
    return data.filter(whole), data.filter(~whole).select("source_file", "line")


def _field(name: str) -> Column:
    """The text below a header name; NULL if the file has no such column."""
    return F.get("_fields", F.array_position("_names", F.lit(name)).cast("int") - 1)


def scan_radiation_csv(spark: SparkSession, path: str, site_pattern: str = r"([^/]+?)(?:_rerun)?\.csv$") -> DataFrame:
    """Rows of every ``;``-separated irradiance export under ``path``, shaped like the landed radiation table.

    A file's header is its comment line starting ``# Observation period``; files
    without one are skipped, and so are damaged lines.  Values are matched to columns by header name, so files
    whose column order differs by year still line up; values that do not parse as
    numbers become NULL.  ``site_id`` is taken from the file name.
    """
    rows, _ = _whole_lines(spark, path, ";", F.col("line").startswith(RADIATION_HEADER_PREFIX))
    cols = [_field(name).alias(raw) if raw == "observation_period" else _field(name).try_cast("double").alias(raw) for name, raw in RADIATION_CSV_COLUMNS]
    out = rows.select(
        F.regexp_extract("source_file", site_pattern, 1).alias("site_id"),
        F.regexp_extract("source_file", r"([^/]+)$", 1).alias("source_file"),
        *cols,
    )
    return out.filter(F.col("observation_period").isNotNull())


def scan_weather_csv(
    spark: SparkSession, path: str, measures: dict[str, str], site_pattern: str = r"([^/]+?)\.csv$", drop_incomplete: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Hourly rows of a folder of weather exports, and the damaged lines (source_file, line).

    ``measures`` maps header names, such as ``cloud_cover (%)``, to the columns returned beside ``site_id`` (taken
    from the file's path) and ``timestamp``.  Columns may stand in any order.  Of lines with the same time the first
    whole one counts.  Rows lacking a measure are dropped unless ``drop_incomplete`` is off.
    """
    rows, damaged = _whole_lines(spark, path, ",", F.array_contains("_fields", "time"))
    read = rows.select(
        F.regexp_extract("source_file", site_pattern, 1).alias("site_id"),
        _field("time").try_cast("timestamp").alias("timestamp"),
        F.struct("source_file", "_order").alias("_order"),
        F.struct(*[_field(name).try_cast("double").alias(column) for name, column in measures.items()]).alias("_values"),
    )
    first = read.filter("timestamp is not null").groupBy("site_id", "timestamp").agg(F.min_by("_values", "_order").alias("_values"))
    out = first.select("site_id", "timestamp", "_values.*")
    return (out.dropna() if drop_incomplete else out), damaged
