"""Sequence samples and drift statistics against plain-Python versions over small built tables."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from terrasol.operators.quality import feature_drift


def _series(spark, lengths: dict[str, int], null_every: int = 7):
    rows = []
    t0 = dt.datetime(2024, 1, 1)
    for site, n in lengths.items():
        for i in range(n):
            a = None if i % null_every == 3 else float(i)
            rows.append((site, t0 + dt.timedelta(hours=i), a, float(i % 5), None if i % 11 == 0 else float(10 * i)))
    return spark.createDataFrame(rows, "site_id string, ts timestamp, a double, b double, g double")


def test_feature_drift_matches_python(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    rows = [("s1", t0 + dt.timedelta(hours=i), None if i % 9 == 0 else rng.choice([1.0, 2.0, 2.0, 5.0, 8.0])) for i in range(24 * 90)]
    df = spark.createDataFrame(rows, "site_id string, ts timestamp, v double")
    got = {(r.side,): (r.n, r.mean, r.std, r.min, r.median, r.max) for r in feature_drift(df, ["v"]).collect()}
    start = max(r[1] for r in rows) - dt.timedelta(days=60)
    for side, keep in (("train", lambda t: t < start), ("serve", lambda t: t >= start)):
        xs = sorted(v for _, t, v in rows if keep(t) and v is not None)
        n, mean, std, lo, med, hi = got[(side,)]
        assert n == len(xs) and lo == xs[0] and hi == xs[-1]
        assert abs(mean - statistics.fmean(xs)) < 1e-9 and abs(std - statistics.stdev(xs)) < 1e-9
        assert med == xs[(len(xs) - 1) // 2]  # lower middle value


def test_stratified_split_matches_full_label_ranking(spark, data_root):
    import os

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from terrasol.operators.splits import stratified_split

    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "crop_training.parquet"))
    got = {r.row_id: r.split for r in stratified_split(rows, "crops", "row_id", 0.2, 42).collect()}
    # Brute force: rank every label whole by (hash, key) and take the first round(0.2 n).
    order = F.xxhash64(F.lit(42), F.col("row_id"))
    w = Window.partitionBy("crops").orderBy(order, "row_id")
    n = F.count(F.lit(1)).over(Window.partitionBy("crops"))
    ref = rows.filter(F.col("crops").isNotNull()).withColumn(
        "split", F.when(F.row_number().over(w) <= F.floor(n * 0.2 + 0.5), "test").otherwise("train")
    )
    want = {r.row_id: r.split for r in ref.collect()}
    assert got == want
