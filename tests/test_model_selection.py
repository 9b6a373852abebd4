"""Model selection on small made-up rows: patience of boosting, stored stacks, and climates left out of a fit."""

from __future__ import annotations

import datetime as dt
import random
import threading

import pytest
from pyspark.sql import functions as F
from terrasol.plans import models

COLUMNS = "site_id string, climate string, ts timestamp_ntz, x double, y double, ghi double"


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(3)
    out = []
    for site, climate in (("a", "dry"), ("b", "dry"), ("c", "wet"), ("d", "alpine")):
        for hour in range(60):
            x, y = draw.random(), draw.random()
            out.append((site, climate, dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour), x, y, 500 * x + 50 * draw.gauss(0, 1)))
    return spark.createDataFrame(out, COLUMNS).repartition(2, "site_id").cache()


def test_unseen_climates(rows):
    found = {r.climate: r for r in models.unseen_climate_errors(rows, ["x", "y"], "ghi", maxIter=10, maxDepth=3).collect()}
    plain = [(r.climate, r.ghi) for r in rows.collect()]
    assert {c: (r.test_sites, r.train_rows, r.test_rows) for c, r in found.items()} == {"dry": (2, 120, 120), "wet": (1, 180, 60), "alpine": (1, 180, 60)}
    for climate, row in found.items():
        others = [v for c, v in plain if c != climate]
        own = [v for c, v in plain if c == climate]
        mean = sum(others) / len(others)
        assert row.baseline_mae == pytest.approx(sum(abs(v - mean) for v in own) / len(own), abs=1e-4)
        assert row.mae < row.baseline_mae


def test_a_single_climate_has_nothing_to_learn_from(rows):
    only = models.unseen_climate_errors(rows.filter(F.col("climate") == "dry"), ["x", "y"], "ghi").collect()
    assert [tuple(r) for r in only] == [("dry", 2, 0, 120, None, None, None, None, None)]
