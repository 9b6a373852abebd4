"""Glucose jobs: parse monitor logs, build window features, score with supplied models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrasol.operators.glucose import glucose_features
from terrasol.plans.common import open_tables
from terrasol.session import fresh_dir
from terrasol.sources.glucose import parse_glucose_log, write_json_by_patient


def glucose_log_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    """Parse log lines into readings and write them as JSON lines per patient; returns the parsed rows."""
    t = open_tables(spark, base)
    readings = parse_glucose_log(t.glucose_log)
    path = fresh_dir(spark, "glucose_readings")
    write_json_by_patient(readings, path)
    back = spark.read.schema(readings.schema).json(path)
    return back.select(*readings.columns)


def glucose_features_job(spark: SparkSession, base: str) -> DataFrame:
    t = open_tables(spark, base)
    return glucose_features(parse_glucose_log(t.glucose_log))
