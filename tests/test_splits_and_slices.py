"""Hand-counted rows: embargo after incomplete rows are gone, forecast days, and soil encoding."""

from __future__ import annotations

import datetime as dt
from terrasol.operators.forecasts import horizon_slice
from terrasol.plans.irradiance import usable_rows

START = dt.datetime(2024, 1, 1)


def test_embargo_counts_complete_rows_only(spark):
    hours = [START + dt.timedelta(hours=h) for h in range(12)]
    # Row 5 is the first after the cut and has no feature.
    rows = [("s", ts, None if i == 5 else 1.0, 2.0) for i, ts in enumerate(hours)]
    frame = spark.createDataFrame(rows, "site_id string, ts timestamp_ntz, x double, y double")
    found = usable_rows(frame, ["x"], "y", cut1=hours[4], cut2=hours[8], embargo=2).collect()
    splits = {hours.index(r.ts): r.split for r in found}
    assert splits == {**{i: "train" for i in range(5)}, 6: None, 7: None, 8: "validation", 9: None, 10: None, 11: "test"}


def test_forecast_day_is_today_if_covered_and_a_given_day_as_given(spark):
    rows = [(site, START + dt.timedelta(days=d, hours=h), 1.0) for site, days in (("a", range(7)), ("b", range(2))) for d in days for h in range(24)]
    matrix = spark.createDataFrame(rows, "site_id string, ts timestamp_ntz, svr double")

    def days(**choice):
        return {(r.site_id, r.ts.day) for r in horizon_slice(matrix, **choice).collect()}

    assert days(today="2024-01-03") == {("a", 3), ("b", 2)}
    assert days() == {("a", 7), ("b", 2)}
    assert days(day="2024-01-04") == {("a", 4)}
    assert [r.ts.hour for r in horizon_slice(matrix, hours=1, day="2024-01-01").collect()] == [12, 12]
