"""Stored forecasts: latest value per key, upserts, wide matrices, slices and physical constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasol.session import path_exists

# Irradiance models (W/m2, solar clock) and plant power series (MW, civil clock).
GHI_MODELS = ["xgboost", "lightgbm", "random_forest", "extra_trees", "svr"]
PLANT_MODELS = ["lstm", "lgbm"]
PLANT_SERIES = ["lstm", "lgbm", "actual"]
FORECAST_KEY = ["site_id", "model", "ts"]
# Forecasts may exceed clear sky by at most this factor when the cap is on.
CLEAR_SKY_CAP = 1.1


def latest_forecasts(forecasts: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Final state after replaying every scoring run as an upsert: the latest ``run_at`` per key wins.

    Replaying runs in order and replacing matching keys leaves, for each key, the row
    of the latest run (ties to the larger forecast_id).  That is a keyed ``max`` over
    a struct led by (run_at, forecast_id), computed in one partial+final aggregate
    instead of a loop over runs.
    """
    rows = forecasts if models is None else forecasts.filter(F.col("model").isin(models))
    # Two hash aggregates: the largest forecast_id within each run, then the latest run per key.
    per_run = rows.groupBy(*FORECAST_KEY, "run_at").agg(
        F.max("forecast_id").alias("forecast_id"), F.max_by("value", "forecast_id").alias("value")
    )
    best = per_run.groupBy(*FORECAST_KEY).agg(
        F.max("run_at").alias("run_at"),
        F.max_by("forecast_id", "run_at").alias("forecast_id"),
        F.max_by("value", "run_at").alias("value"),
    )
    return best.select(*FORECAST_KEY, "value", "run_at", "forecast_id")


def upsert_table(spark: SparkSession, updates: DataFrame, target: str, keys: list[str], partition_col: str, staging: str) -> DataFrame:
    """Upsert ``updates`` into the Parquet table at ``target``, rewriting only the touched partitions.

    The table is created when absent.  Otherwise the rows of the partitions that the
    updates touch are read, rows whose key is updated are dropped (anti join), the
    updates are added, the merged partitions are staged at ``staging`` and then
    swapped in with a dynamic partition overwrite.  Untouched partitions are never
    read or rewritten.  Applying the same updates twice leaves the same rows.
    """
    if not path_exists(spark, target):
        updates.sortWithinPartitions(partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(target)
        return spark.read.parquet(target)
    existing = spark.read.parquet(target)
    touched = updates.select(partition_col).distinct()
    old = existing.join(touched, partition_col, "left_semi")
    merged = old.join(updates.select(*keys), keys, "left_anti").unionByName(updates.select(*existing.columns))
    merged.sortWithinPartitions(partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(staging)
    staged = spark.read.schema(existing.schema).parquet(staging)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(target)
    return spark.read.parquet(target)


def model_matrix(latest: DataFrame, models: list[str] = GHI_MODELS) -> DataFrame:
    """One row per (site, ts) with one column per model; a pivot over a fixed model list (no extra pass)."""
    rows = latest.filter(F.col("model").isin(models))
    wide = rows.groupBy("site_id", "ts").pivot("model", models).agg(F.first("value"))
    return wide.select("site_id", "ts", *[F.col(m).cast("double").alias(m) for m in models])


def horizon_slice(matrix: DataFrame, hours: int = 24, day=None, as_of=None, today=None) -> DataFrame:
    """Rows in [D 00:00, D + hours) per site.

    D is ``day`` as given; without it, ``today`` (default: the current date) where the site's forecasts cover
    it, else the site's last forecast date.  ``hours == 1`` returns the single hour containing ``as_of``
    (default D 12:00).
    """
    now = F.lit(today).cast("date") if today is not None else F.current_date()
    date = F.to_date("ts")
    covered = F.coalesce(F.max(date == now), F.lit(False))
    chosen = F.lit(day).cast("date") if day is not None else F.when(covered, now).otherwise(F.max(date))
    per_site = matrix.groupBy("site_id").agg(chosen.alias("_last"))
    out = matrix.join(per_site, "site_id")
    start = F.col("_last").cast("timestamp_ntz")
    if hours == 1:
        at = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else start + F.expr("INTERVAL 12 HOURS")
        hour_start = F.date_trunc("hour", at).cast("timestamp_ntz")
        cond = F.col("ts") == hour_start
    else:
        cond = (F.col("ts") >= start) & (F.col("ts") < start + F.make_dt_interval(hours=F.lit(hours)))
    return out.filter(cond).drop("_last")


def apply_constraints(df: DataFrame, value: str = "value", bias: float = 0.0, cap: bool = True) -> DataFrame:
    """Add bias, floor at 0, zero at night, and optionally cap at 1.1 x clear-sky GHI; NULL stays NULL."""
    v = F.greatest(F.col(value) + F.lit(bias), F.lit(0.0))
    night = (F.col("is_day_pvlib") == 0) | (F.col("cos_zenith") <= 0)
    v = F.when(night, F.lit(0.0)).otherwise(v)
    if cap:
        v = F.least(v, F.lit(CLEAR_SKY_CAP) * F.col("clear_ghi"))
    return df.withColumn("predicted_ghi", F.when(F.col(value).isNull(), None).otherwise(v))


def forecast_summary(constrained: DataFrame) -> DataFrame:
    """Peak and daytime-mean forecast per site and model, with the number of hours."""
    return constrained.groupBy("site_id", "model").agg(
        F.max("predicted_ghi").alias("peak"),
        F.avg(F.when(F.col("is_day_pvlib") == 1, F.col("predicted_ghi"))).alias("day_mean"),
        F.count(F.lit(1)).alias("hours"),
    )
