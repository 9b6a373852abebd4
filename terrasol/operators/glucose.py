"""Sliding-window glucose features per patient and two-stage (classifier, then regressor) scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Readings kept in the window (one hour at five-minute polls) and its span in minutes.
WINDOW_READINGS = 12
WINDOW_MINUTES = 60
DEFAULT_BASAL = 1.0
FEATURE_COLUMNS = [f"glucose_t-{5 * (i + 1)}min" for i in range(WINDOW_READINGS)] + [
    "basal_rate",
    "glucose_slope",
    "time_of_day_morning",
    "time_of_day_afternoon",
    "time_of_day_evening",
    "time_of_day_night",
]


def drop_rereads(readings: DataFrame) -> DataFrame:
    """Drop a reading equal in time and value to the previous one of the same patient (a re-read line)."""
    w = Window.partitionBy("patient_id").orderBy("time", "log_id")
    same = (F.lag("time").over(w) == F.col("time")) & (F.lag("glucose").over(w) == F.col("glucose"))
    return readings.withColumn("_reread", F.coalesce(same, F.lit(False))).filter(~F.col("_reread")).drop("_reread")


def glucose_features(readings: DataFrame) -> DataFrame:
    """Window of the last 12 readings (newest first, zero-padded), slope, carried basal and time-of-day flags.

    One window spec per patient; a patient's log is one partition of the sort, and
    the lags look back a fixed 11 rows, so nothing is collected per patient.
    """
    rows = drop_rereads(readings)
    w = Window.partitionBy("patient_id").orderBy("time", "log_id")
    window = F.array(*[F.lag("glucose", i, 0.0).over(w) for i in range(WINDOW_READINGS)])
    basal = F.coalesce(F.last("basal_rate", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(DEFAULT_BASAL))
    hour = F.hour("time")
    out = rows.withColumns({"window": window, "basal": basal})
    return out.select(
        "log_id",
        "patient_id",
        "time",
        "window",
        ((F.col("window")[0] - F.col("window")[WINDOW_READINGS - 1]) / F.lit(float(WINDOW_MINUTES))).alias("slope"),
        "basal",
        ((hour >= 5) & (hour < 11)).cast("int").alias("morning"),
        ((hour >= 11) & (hour < 17)).cast("int").alias("afternoon"),
        ((hour >= 17) & (hour < 23)).cast("int").alias("evening"),
        ((hour >= 23) | (hour < 5)).cast("int").alias("night"),
    )


def model_inputs(features: DataFrame) -> DataFrame:
    """Named model columns from the window features (``glucose_t-5min`` is the current reading)."""
    cols = {f"glucose_t-{5 * (i + 1)}min": F.col("window")[i] for i in range(WINDOW_READINGS)}
    cols.update(
        {
            "basal_rate": F.col("basal"),
            "glucose_slope": F.col("slope"),
            "time_of_day_morning": F.col("morning"),
            "time_of_day_afternoon": F.col("afternoon"),
            "time_of_day_evening": F.col("evening"),
            "time_of_day_night": F.col("night"),
        }
    )
    return features.withColumns(cols)


def align_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add every model column the frame lacks as 0, so any stored column list can be served."""
    missing = {c: F.lit(0.0) for c in columns if c not in df.columns}
    return df.withColumns(missing) if missing else df


def gated_scoring(features: DataFrame, classifier, regressor, columns: list[str]) -> DataFrame:
    """needed = classifier decision; amount = regressor output only where needed = 1, else exactly 0.

    ``classifier`` and ``regressor`` are fitted MLlib ``PipelineModel``s that read
    the columns in ``columns`` and write ``prediction``.  For analysis, not dosing.
    """
    rows = align_columns(model_inputs(features), columns)
    decided = classifier.transform(rows).withColumn("needed", F.col("prediction").cast("int")).drop("prediction", "features", "rawPrediction", "probability")
    amount = regressor.transform(decided).withColumn(
        "amount", F.when(F.col("needed") == 1, F.col("prediction").cast("double")).otherwise(F.lit(0.0))
    )
    return amount.select("log_id", "needed", "amount")
