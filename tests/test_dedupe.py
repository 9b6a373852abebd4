"""Keep-first and keep-last by arrival order against a plain-Python pass."""

from __future__ import annotations

import random

from terrasol.operators.dedupe import keep_first, keep_last


def test_keep_first_and_last_follow_arrival_order(spark):
    rng = random.Random(11)
    rows = [(f"k{rng.randint(0, 20)}", i, None if i % 7 == 0 else rng.random()) for i in range(500)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, arrival long, value double").repartition(7)
    first, last = {}, {}
    for key, arrival, value in rows:
        if key not in first or arrival < first[key][0]:
            first[key] = (arrival, value)
        if key not in last or arrival > last[key][0]:
            last[key] = (arrival, value)
    assert {r.key: (r.arrival, r.value) for r in keep_first(df, ["key"], "arrival").collect()} == first
    assert {r.key: (r.arrival, r.value) for r in keep_last(df, ["key"], "arrival").collect()} == last
