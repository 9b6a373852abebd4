"""Standing tables and stored models while new files land in a dataset; the tables are made up or small copies."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from terrasol import stores
from terrasol.plans import irradiance
from terrasol.plans.common import open_tables


def land(spark, folder, table, rows, mode="errorifexists"):
    rows.write.mode(mode).parquet(f"{folder}/{table}.parquet")


@pytest.fixture
def landed(spark, small_dir, tmp_path):
    """A copy of the tables that plants and crops need."""
    for table in ("sites", "weather_hourly", "forecasts", "crop_thresholds"):
        land(spark, str(tmp_path), table, spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")))
    return str(tmp_path)


def test_versions(spark, tmp_path):
    table = stores.standing_table(spark, str(tmp_path), "numbers")
    assert stores.current_version(spark, table) is None
    stores.write_version(spark.range(3), table)
    more = stores.write_version(stores.current_version(spark, table).union(spark.range(3, 5)), table)
    os.makedirs(f"{table}/version-{'9' * 20}")  # a version that was never finished
    assert more.count() == stores.current_version(spark, table).count() == 5


def test_models_follow_their_own_tables(spark, tmp_path):
    folder = str(tmp_path)
    land(spark, folder, "soil", spark.range(3))
    store = stores.model_store(spark, folder, "crops", "soil")
    land(spark, folder, "others", spark.range(3))
    assert stores.model_store(spark, folder, "crops", "soil") == store
    assert stores.newest_store(spark, folder, "crops", "done/_SUCCESS") is None
    spark.range(1).write.parquet(f"{store}/done")
    land(spark, folder, "soil", spark.range(3), "append")
    assert stores.model_store(spark, folder, "crops", "soil") != store
    assert stores.newest_store(spark, folder, "crops", "done/_SUCCESS") == store


def test_finished_sites_are_not_computed_again(spark, small_dir, tmp_path):
    table = str(tmp_path / "series")
    sites = [row.site_id for row in open_tables(spark, small_dir).sites.select("site_id").orderBy("site_id").collect()]
    irradiance.write_new_sites(spark, spark.createDataFrame([(sites[0], 1)], "site_id string, x int"), table)
    left = irradiance.unfinished_sites(open_tables(spark, small_dir), table)
    assert sorted(row.site_id for row in left.sites.select("site_id").collect()) == sites[1:]
    assert left.weather_hourly.filter(F.col("site_id") == sites[0]).count() == 0
