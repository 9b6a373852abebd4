"""Decoding of sensor replies and monitor log lines, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from terrasol.sources.glucose import parse_glucose_log


def test_glucose_lines_keep_plain_numbers_only(spark):
    lines = {1: "112", 2: "", 3: "ERR", 4: "1d", 5: " 98.5\r", 6: "\t120\t", 7: "-", 8: "7.", 9: "+101"}
    rows = [Row(log_id=k, patient_id="p1", time="2024-01-01 08:00:05", raw_line=v, basal_rate=None) for k, v in lines.items()]
    df = spark.createDataFrame(rows, "log_id long, patient_id string, time string, raw_line string, basal_rate double")
    got = {r.log_id: r.glucose for r in parse_glucose_log(df).collect()}
    assert got == {1: 112.0, 5: 98.5, 6: 120.0, 9: 101.0}
