"""The boosted crop model over (row, crop) pairs, on soil samples made up for the test."""

from __future__ import annotations

import random
import time

import pytest

from terrasol.ml import fits

SCHEMA = "row_id long, soil string, n double, p double, k double, soil_ph double, temp double, relative_humidity double, crops string"
MEANS = {"barley": 10.0, "maize": 40.0, "rice": 70.0, "tea": 100.0}


@pytest.fixture(scope="module")
def samples(spark):
    draw = random.Random(2)
    rows = []
    for row_id in range(240):
        crop = draw.choice(sorted(MEANS))
        measures = [draw.gauss(MEANS[crop], 4.0) if draw.random() > 0.05 else None for _ in range(6)]
        rows.append((row_id, draw.choice(["clay", "loam", None]), *measures, crop if row_id % 40 else None))
    return spark.createDataFrame(rows, SCHEMA)


def test_partitions_follow_rows_and_cores(spark):
    cores = fits.cores(spark)
    assert fits.partitions_for(spark, 0) == 1
    assert fits.partitions_for(spark, 7_000_000, 10_000) == max(cores, 7)
    assert fits.partitions_for(spark, 10**9) == max(cores, 1000)
