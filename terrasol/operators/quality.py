"""Data-quality reports over site tables: coverage, NULL profiles, collection status, duplicates, freshness, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def dataset_quality(frame: DataFrame) -> DataFrame:
    """One row per site: rows, time range, day/night rows, NULL counts, aerosol provenance and maxima."""
    return frame.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("is_day_pvlib") == 1).alias("day_rows"),
        F.count_if(F.col("is_day_pvlib") == 0).alias("night_rows"),
        F.count_if(F.col("ghi_cams").isNull()).alias("null_ghi_cams"),
        F.count_if(F.col("ghi_openmeteo").isNull()).alias("null_ghi_openmeteo"),
        F.count_if(F.col("temperature_2m").isNull()).alias("null_temperature"),
        F.count_if(F.col("aerosol_data_real") == 1).alias("real_aerosol_rows"),
        F.count_if(F.col("aerosol_data_real") == 0).alias("estimated_aerosol_rows"),
        F.max("ghi_cams").alias("max_ghi_cams"),
        F.max("ghi_openmeteo").alias("max_ghi_openmeteo"),
        F.max("csi").alias("max_csi"),
    )


def null_profile(df: DataFrame, measures: list[str], entity: str = "site_id") -> DataFrame:
    """Per entity and measure with any NULL: count and percentage; plus a row counting usable rows.

    One aggregate pass computes every count; ``unpivot`` then turns the wide row
    into one row per measure.
    """
    any_present = F.greatest(*[F.col(c).isNotNull().cast("int") for c in measures]) == 1
    wide = df.groupBy(entity).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(any_present).alias("*any_measure_present"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in measures],
    )
    long = wide.unpivot([entity, "_rows"], [*measures, "*any_measure_present"], "column_name", "null_count")
    long = long.filter((F.col("null_count") > 0) | (F.col("column_name") == "*any_measure_present"))
    return long.select(
        entity,
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        (F.lit(100.0) * F.col("null_count") / F.col("_rows")).alias("null_pct"),
    )


def collection_status(sites: DataFrame, aligned: DataFrame, choice: DataFrame) -> DataFrame:
    """Per site: complete if the aligned dataset has rows, with source and row count; plus totals per status."""
    counts = aligned.groupBy("site_id").agg(F.count(F.lit(1)).alias("row_count"))
    per_site = (
        sites.select("site_id")
        .join(counts, "site_id", "left")
        .join(choice.select("site_id", "radiation_source"), "site_id", "left")
        .withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("long"))
        .withColumn("status", F.when(F.col("row_count") > 0, "complete").otherwise("failed"))
    )
    per_site = per_site.select("site_id", "status", "radiation_source", "row_count")
    totals = per_site.groupBy("status").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(None).cast("string").alias("site_id"), "status", F.lit(None).cast("string").alias("radiation_source"), "row_count"
    )
    return per_site.unionByName(totals)


def duplicate_keys(df: DataFrame, table_name: str, key_text: F.Column, keys: list[str]) -> DataFrame:
    """Keys occurring more than once, rendered as text, with their counts."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
    return counted.select(F.lit(table_name).alias("table_name"), key_text.alias("key_text"), "occurrences")


def series_freshness(expected: DataFrame, observed: DataFrame) -> DataFrame:
    """Expected series (kind, entity, series) left-joined to their observed row count and time range."""
    stats = observed.groupBy("kind", "entity", "series").agg(
        F.count(F.lit(1)).alias("rows"), F.min("t").alias("first_ts"), F.max("t").alias("last_ts")
    )
    out = expected.join(stats, ["kind", "entity", "series"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
    return out.select(
        "kind",
        "entity",
        "series",
        "rows",
        "first_ts",
        "last_ts",
        F.when(F.col("rows") > 0, "ok").otherwise("missing").alias("status"),
    )


DRIFT_FEATURES = ["temperature_2m", "relative_humidity_2m", "cloud_cover", "wind_speed_10m", "ghi_openmeteo", "aerosol_optical_depth"]
DRIFT_SERVING_DAYS = 60


def feature_drift(rows: DataFrame, features: list[str] = DRIFT_FEATURES, serving_start=None, entity: str = "site_id", ts: str = "ts", serving_days: int = DRIFT_SERVING_DAYS) -> DataFrame:
    """Distribution of each feature in training rows (before the serving start) and serving rows (from it on).

    ``serving_start`` is one instant for every entity; by default each entity's own
    last ``serving_days`` days are serving data.  Per (entity, feature, side): count of
    non-NULL values (0 if there are none), mean, sample deviation, min, exact median (lower middle value) and
    max.  One grouped aggregate over the long form; each group is one entity's history
    of one feature, bounded by the span of the data, not by the number of entities.
    """
    if serving_start is None:
        start = F.max(ts).over(Window.partitionBy(entity)) - F.expr(f"INTERVAL {int(serving_days)} DAYS")
    else:
        start = F.lit(serving_start).cast("timestamp")
    tagged = rows.select(entity, ts, *features).withColumn("side", F.when(F.col(ts) >= start, "serve").otherwise("train"))
    long = tagged.unpivot([entity, "side"], features, "feature", "x")
    return long.groupBy(entity, "feature", "side").agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY x)").alias("median"),
        F.max("x").alias("max"),
    )
