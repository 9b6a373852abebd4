"""Reading the landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``{base}/{name}.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables of one folder.  Nothing is read until a plan runs."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


class SiteTables(Tables):
    """The tables of a folder with the rows of some sites only, so that nothing is computed for the others."""

    def __init__(self, spark: SparkSession, base: str, site_ids: DataFrame):
        super().__init__(spark, base)
        self.site_ids = site_ids

    def __getattr__(self, name: str) -> DataFrame:
        table = super().__getattr__(name)
        return table.join(self.site_ids, "site_id", "left_semi") if "site_id" in table.columns else table
