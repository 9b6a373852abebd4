"""Results worked out by hand for small inputs: clocks, rain counters, scorecards, crop rules, distances and payloads."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from terrasol.operators.clocks import solar_clock, utc_from_solar
from terrasol.operators.features import add_days_since_rain
from terrasol.operators.quality import feature_drift
from terrasol.plans.irradiance import write_new_sites
from terrasol.sources.payloads import scan_radiation_payloads

DAY = dt.datetime(2024, 5, 1)


def test_days_since_rain(spark):
    rain = [0.0, 4.9, 5.0, None, 0.0]
    rows = spark.createDataFrame([("s", DAY + dt.timedelta(hours=i), r) for i, r in enumerate(rain)], "site_id string, ts timestamp, precipitation double")
    assert [round(r.days_since_rain * 24) for r in add_days_since_rain(rows).orderBy("ts").collect()] == [1, 2, 0, 1, 2]


def test_solar_clock_has_an_inverse(spark):
    rows = spark.createDataFrame([(DAY, 75.0), (DAY, -33.3)], "ts timestamp, lon double").withColumn("solar", solar_clock("ts", "lon"))
    found = rows.withColumn("back", utc_from_solar("solar", "lon")).orderBy(F.desc("lon")).collect()
    assert found[0].solar == DAY.replace(hour=5)
    assert all(r.back == r.ts for r in found)


def test_drift_counts_a_side_without_values(spark):
    rows = spark.createDataFrame([("s", DAY, 1.0), ("s", DAY + dt.timedelta(days=90), None)], "site_id string, ts timestamp, x double")
    assert {r.side: r.n for r in feature_drift(rows, ["x"]).collect()} == {"train": 1, "serve": 0}


def test_last_value_of_a_repeated_payload_key_counts(spark):
    hours = '{"2024050110": 1, "2024050110": 2, "2024050199": 3, "2024050111": -999}'
    text = '{"properties": {"parameter": {"ALLSKY_SFC_SW_DWN": %s, "ALLSKY_SFC_SW_DNI": {"2024050111": 5, "2024050112": 6}}}}' % hours
    found = scan_radiation_payloads(spark.createDataFrame([("s", text)], "site_id string, payload string")).orderBy("ts").collect()
    assert [(r.ts.hour, r.ghi_cams, r.dni_cams) for r in found] == [(10, 2.0, None), (11, None, 5.0)]


def test_finished_sites_stay_as_they_are(spark, tmp_path):
    path = str(tmp_path / "series")
    write_new_sites(spark, spark.createDataFrame([("a", 1)], "site_id string, x int"), path)
    table = write_new_sites(spark, spark.createDataFrame([("a", 2), ("b", 3)], "site_id string, x int"), path)
    assert sorted(map(tuple, table.collect())) == [("a", 1), ("b", 3)]
