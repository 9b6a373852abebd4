"""Time-series features per site, computed with one ``partitionBy(site).orderBy(ts)`` window spec.

Lags and rolling frames count **rows**, not hours: gaps in a site's series are not
filled, matching how the training data was built.  All window columns of one call
share a single partitioning and sort, so they run in one Window operator after a
single exchange.  One site's history (at most a few years of hourly rows) is
processed in one task; that bound does not grow with the number of sites.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrasol.functions.columns import clip

# Lagged columns: output prefix, source column, lags in rows.
LAG_SPEC = [
    ("ghi", "ghi_openmeteo", [1, 2, 3, 6, 24, 48, 168]),
    ("cloud", "cloud_cover", [1, 2, 3, 6, 24]),
    ("aod", "aerosol_optical_depth", [1, 3, 6, 24]),
    ("temp", "temperature_2m", [1, 3, 24]),
    ("humid", "relative_humidity_2m", [1, 3, 24]),
    ("kt", "kt", [1, 2, 3, 24]),
    ("sunshine", "sunshine_duration", [1, 3]),
]
# Rolling statistics: output prefix, source column, statistic, window length in rows.
ROLL_SPEC = [
    ("ghi", "ghi_openmeteo", "mean", 3),
    ("ghi", "ghi_openmeteo", "mean", 6),
    ("ghi", "ghi_openmeteo", "mean", 24),
    ("ghi", "ghi_openmeteo", "max", 24),
    ("ghi", "ghi_openmeteo", "std", 3),
    ("ghi", "ghi_openmeteo", "std", 24),
    ("cloud", "cloud_cover", "mean", 3),
    ("cloud", "cloud_cover", "mean", 6),
    ("cloud", "cloud_cover", "max", 24),
    ("kt", "kt", "mean", 3),
    ("kt", "kt", "std", 3),
    ("kt", "kt", "mean", 24),
    ("aod", "aerosol_optical_depth", "mean", 24),
    ("aod", "aerosol_optical_depth", "max", 24),
    ("sunshine", "sunshine_duration", "mean", 3),
    ("sunshine", "sunshine_duration", "mean", 6),
]
PRECIP_SUMS = [6, 24, 72]
# Precipitation (mm) at or above which an hour counts as wet.
WET_HOUR_MM = 5.0

LAG_COLUMNS = [f"{p}_lag_{n}h" for p, _, lags in LAG_SPEC for n in lags] + ["kt_delta_1h", "cloud_delta_1h"]
ROLL_COLUMNS = [f"{p}_roll_{s}_{n}h" for p, _, s, n in ROLL_SPEC] + [f"precip_sum_{n}h" for n in PRECIP_SUMS]
PHYSICS_COLUMNS = ["beam_fraction", "diffuse_fraction", "poa_proxy", "air_mass", "turbidity_proxy", "sunshine_fraction"]
INTERACTION_COLUMNS = [
    "humid_cloud",
    "dust_loading",
    "wind_dust",
    "surface_wet",
    "aerosol_cloud",
    "zenith_kt",
    "zenith_cloud",
]
CALENDAR_COLUMNS = [
    "hour",
    "month",
    "year",
    "hour_sin",
    "hour_cos",
    "doy_sin",
    "doy_cos",
    "season",
    "is_monsoon",
    "is_ne_monsoon",
    "is_morning",
    "solar_noon_dist",
]


def site_window(entity: str = "site_id", ts: str = "ts"):
    return Window.partitionBy(entity).orderBy(ts)


def add_calendar_features(df: DataFrame, clock: str) -> DataFrame:
    """Hour, month, year, cyclic hour and day-of-year, season and monsoon flags from ``clock``."""
    c = F.col(clock)
    month = F.month(c)
    frac_hour = F.hour(c) + F.minute(c) / F.lit(60.0)
    two_pi = F.lit(2.0 * math.pi)
    return df.withColumns(
        {
            "hour": F.hour(c),
            "month": month,
            "year": F.year(c),
            "hour_sin": F.sin(two_pi * frac_hour / F.lit(24.0)),
            "hour_cos": F.cos(two_pi * frac_hour / F.lit(24.0)),
            "doy_sin": F.sin(two_pi * F.dayofyear(c) / F.lit(365.25)),
            "doy_cos": F.cos(two_pi * F.dayofyear(c) / F.lit(365.25)),
            "season": F.when(month.isin(12, 1, 2), 0).when(month.isin(3, 4, 5), 1).when(month.isin(6, 7, 8, 9), 2).otherwise(3),
            "is_monsoon": month.isin(6, 7, 8, 9).cast("int"),
            "is_ne_monsoon": month.isin(10, 11).cast("int"),
            "is_morning": (F.hour(c) < 12).cast("int"),
            "solar_noon_dist": F.abs(F.hour(c) - F.lit(12)),
        }
    )


def _rolling(col: str, stat: str, n: int, w) -> F.Column:
    frame = w.rowsBetween(1 - n, 0)
    if stat == "mean":
        return F.avg(col).over(frame)
    if stat == "max":
        return F.max(col).over(frame)
    if stat == "std":
        return F.coalesce(F.stddev_samp(col).over(frame), F.lit(0.0))
    if stat == "sum":
        return F.coalesce(F.sum(col).over(frame), F.lit(0.0))
    raise ValueError(stat)


def lag_columns(w) -> dict[str, F.Column]:
    cols = {f"{p}_lag_{n}h": F.lag(src, n).over(w) for p, src, lags in LAG_SPEC for n in lags}
    cols["kt_delta_1h"] = F.col("kt") - F.lag("kt", 1).over(w)
    cols["cloud_delta_1h"] = F.col("cloud_cover") - F.lag("cloud_cover", 1).over(w)
    return cols


def rolling_columns(w) -> dict[str, F.Column]:
    cols = {f"{p}_roll_{s}_{n}h": _rolling(src, s, n, w) for p, src, s, n in ROLL_SPEC}
    cols.update({f"precip_sum_{n}h": _rolling("precipitation", "sum", n, w) for n in PRECIP_SUMS})
    return cols


def add_lag_and_rolling_features(df: DataFrame, entity: str = "site_id", ts: str = "ts") -> DataFrame:
    """All 30 lag columns and 19 rolling columns in one window pass."""
    w = site_window(entity, ts)
    return df.withColumns({**lag_columns(w), **rolling_columns(w)})


def add_days_since_rain(df: DataFrame, entity: str = "site_id", ts: str = "ts", threshold: float = WET_HOUR_MM) -> DataFrame:
    """Rows since precipitation last reached ``threshold`` (0 on a wet row), over 24; NULL rain is dry."""
    w = site_window(entity, ts)
    rn = F.row_number().over(w)
    wet = F.coalesce(F.col("precipitation") >= F.lit(threshold), F.lit(False))
    out = df.withColumn("_rn", rn).withColumn("_wet_rn", F.when(wet, F.col("_rn")))
    last_wet = F.max("_wet_rn").over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = out.withColumn("days_since_rain", (F.col("_rn") - F.coalesce(last_wet, F.lit(0))) / F.lit(24.0))
    return out.drop("_rn", "_wet_rn")


def add_group_departure(df: DataFrame, value: str, clock: str, out_col: str, entity: str = "site_id") -> DataFrame:
    """``value`` minus its mean at the same entity and calendar month of ``clock`` (all years, all hours).

    The means are a keyed aggregate (entities x 12 rows) joined back rather than a
    window, so the fact rows are not sorted for it.
    """
    keyed = df.withColumn("_month", F.month(clock))
    means = keyed.groupBy(entity, "_month").agg(F.avg(value).alias("_month_mean"))
    out = keyed.join(means, [entity, "_month"], "left")
    return out.withColumn(out_col, F.col(value) - F.col("_month_mean")).drop("_month", "_month_mean")


def add_physics_features(df: DataFrame) -> DataFrame:
    """Beam and diffuse fractions, plane proxy, air mass, turbidity proxy and sunshine fraction."""
    ghi_safe = F.greatest(F.col("ghi_openmeteo"), F.lit(1.0))
    ghi_safe = F.when(F.col("ghi_openmeteo").isNull(), None).otherwise(ghi_safe)
    zen = clip("zenith", 0.0, 89.9)
    air_mass = clip(F.lit(1.0) / (F.cos(F.radians(zen)) + F.lit(0.001)), 1.0, 40.0)
    return df.withColumns(
        {
            "beam_fraction": clip(F.col("dni_openmeteo") / ghi_safe, 0.0, 2.0),
            "diffuse_fraction": clip(F.col("dhi_openmeteo") / ghi_safe, 0.0, 2.0),
            "poa_proxy": F.col("ghi_openmeteo") * F.col("cos_zenith"),
            "air_mass": air_mass,
        }
    ).withColumns(
        {
            "turbidity_proxy": F.col("aerosol_optical_depth") * F.col("air_mass"),
            "sunshine_fraction": F.col("sunshine_duration") / F.lit(3600.0),
        }
    )


def add_interaction_features(df: DataFrame, rain24: str = "precip_sum_24h") -> DataFrame:
    """Products of humidity, cloud, aerosol, wind, rain and sun angle."""
    aod = F.col("aerosol_optical_depth")
    cloud = F.col("cloud_cover")
    r24 = F.col(rain24)
    return df.withColumns(
        {
            "humid_cloud": F.col("relative_humidity_2m") * cloud / F.lit(100.0),
            "dust_loading": aod * (F.lit(1.0) - clip(r24, 0.0, 50.0) / F.lit(50.0)),
            "wind_dust": F.col("wind_speed_10m") * aod,
            "surface_wet": r24 / (r24 + F.lit(1.0)),
            "aerosol_cloud": aod * cloud / F.lit(100.0),
            "zenith_kt": F.col("cos_zenith") * F.col("kt"),
            "zenith_cloud": clip(F.col("cos_zenith") * (F.lit(1.0) - cloud / F.lit(100.0)), 0.0, 1.0),
        }
    )
