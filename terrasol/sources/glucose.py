"""Monitor log lines -> timestamped glucose readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasol.functions.columns import strip_ws

# A plain decimal number: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_glucose_log(log: DataFrame) -> DataFrame:
    """Keep lines that are a plain number after stripping white space; parse the local time."""
    line = strip_ws("raw_line")
    ok = F.coalesce(line.rlike(NUMBER_PATTERN), F.lit(False))
    return log.filter(ok).select(
        "log_id",
        "patient_id",
        F.try_to_timestamp(F.col("time"), F.lit(LOG_TIME_FORMAT)).cast("timestamp_ntz").alias("time"),
        line.cast("double").alias("glucose"),
        F.col("basal_rate").cast("double").alias("basal_rate"),
    )


def write_json_by_patient(readings: DataFrame, path: str) -> None:
    """Write readings as JSON lines, one folder per patient."""
    readings.repartition("patient_id").write.mode("errorifexists").partitionBy("patient_id").json(path)
