"""Filling air-quality gaps: month-hour climatology for datasets, fixed fill-and-cap for serving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasol.sources.weather import AIR_QUALITY_MEASURES

# Defaults used when a site has no value at that month and hour.
CLIMATOLOGY_DEFAULTS = {"aerosol_optical_depth": 0.15, "dust": 0.0, "pm10": 20.0, "pm2_5": 10.0, "uv_index": 0.0}
# Serving-time fill value and upper cap per air-quality column (None: no cap).
SERVING_FILL_CAP = {
    "aerosol_optical_depth": (0.31, 0.4),
    "dust": (3.32, 5.0),
    "pm10": (20.0, 25.0),
    "pm2_5": (20.48, 25.0),
    "uv_index": (0.0, None),
}


def climatology_impute(df: DataFrame, clock: str = "ts_solar", always_fill: bool = False) -> DataFrame:
    """Fill NULL air quality from the site's (month, hour) mean over all years, then defaults.

    ``aerosol_data_real`` flags rows whose AOD was delivered.  By default a site
    with no missing AOD is left untouched (the other columns are not filled either);
    ``always_fill`` fills every site.  The means are a keyed aggregate (at most
    sites x 288 rows, joined back; AQE broadcasts it when small), so the fact table
    is never sorted for this step.
    """
    keyed = df.withColumns({"_m": F.month(clock), "_h": F.hour(clock)})
    means = keyed.groupBy("site_id", "_m", "_h").agg(
        *[F.avg(c).alias(f"_mean_{c}") for c in AIR_QUALITY_MEASURES],
        F.count_if(F.col("aerosol_optical_depth").isNull()).alias("_aod_nulls"),
    )
    site_gap = means.groupBy("site_id").agg((F.sum("_aod_nulls") > 0).alias("_site_has_gap"))
    means = means.drop("_aod_nulls").join(site_gap, "site_id")
    out = keyed.join(means, ["site_id", "_m", "_h"], "left")
    fill = F.lit(True) if always_fill else F.col("_site_has_gap")
    filled = {
        c: F.when(fill, F.coalesce(F.col(c), F.col(f"_mean_{c}"), F.lit(CLIMATOLOGY_DEFAULTS[c]))).otherwise(F.col(c))
        for c in AIR_QUALITY_MEASURES
    }
    filled["aerosol_data_real"] = F.col("aerosol_optical_depth").isNotNull().cast("int")
    out = out.withColumns(filled)
    return out.drop("_m", "_h", "_site_has_gap", *[f"_mean_{c}" for c in AIR_QUALITY_MEASURES])


def fill_and_cap_air_quality(df: DataFrame) -> DataFrame:
    """Serving-time rule: fill NULL with a fixed value, then cap from above.

    Filling happens on the air-quality rows before they are left-joined to weather,
    so a site that delivered no air quality at all keeps NULL in every hour.  The
    per-site "delivered anything" flag is a keyed aggregate joined back.
    """
    any_value = F.greatest(*[F.col(c).isNotNull().cast("int") for c in SERVING_FILL_CAP])
    delivered = df.groupBy("site_id").agg((F.max(any_value) > 0).alias("_aq_delivered"))
    out = {}
    for c, (fill, cap) in SERVING_FILL_CAP.items():
        v = F.coalesce(F.col(c), F.lit(fill))
        v = F.least(v, F.lit(cap)) if cap is not None else v
        out[c] = F.when(F.col("_aq_delivered"), v).otherwise(F.col(c))
    return df.join(delivered, "site_id", "left").withColumns(out).drop("_aq_delivered")
