"""Shared plumbing for jobs: UTC session, table access, writing and reading back results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrasol.session import fresh_dir, use_utc
from terrasol.tables import Tables


def open_tables(spark: SparkSession, base: str) -> Tables:
    use_utc(spark)
    return Tables(spark, base)


def write_and_reload(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint root and return the written table.

    Reading the files back cuts the lineage: later steps (and retries after a lost
    executor) start from durable files, not from a recomputation of the whole plan.
    """
    path = fresh_dir(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        df.repartition(partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(path)
    else:
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
