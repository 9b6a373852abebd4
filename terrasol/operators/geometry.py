"""Sun position and clear-sky enrichment of site x hour tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasol.functions import solar
from terrasol.functions.columns import clip
from terrasol.operators.clocks import utc_from_solar

# Upper bound of the clearness indices kt and csi.
CLEARNESS_MAX = 1.5


def add_solar_geometry(df: DataFrame, ts_utc: str = "ts", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Zenith, apparent zenith, azimuth, elevation, ``cos_zenith`` (floored at 0) and ``is_day_pvlib``."""
    pos = solar.sun_position(F.col(ts_utc), lat, lon)
    out = df.withColumns({k: pos[k] for k in ("zenith", "apparent_zenith", "azimuth", "elevation")})
    return out.withColumns(
        {
            "cos_zenith": F.greatest(F.cos(F.radians("zenith")), F.lit(0.0)),
            "is_day_pvlib": (F.col("elevation") > F.lit(0.0)).cast("int"),
        }
    )


def add_solar_geometry_solar_clock(df: DataFrame, ts_solar: str = "ts") -> DataFrame:
    """Geometry for rows stamped on the solar clock: the instant is ``ts_solar - lon/15 h``."""
    out = df.withColumn("_ts_utc", utc_from_solar(ts_solar, "lon"))
    return add_solar_geometry(out, "_ts_utc").drop("_ts_utc")


def add_clear_sky(df: DataFrame, ts_utc: str, zenith: str = "zenith") -> DataFrame:
    """Ineichen clear-sky GHI, DNI, DHI from site altitude and Linke turbidity (3 when NULL)."""
    e0 = solar.extraterrestrial(F.col(ts_utc))
    cs = solar.clear_sky(F.col(zenith), "altitude", "linke_turbidity", e0)
    return df.withColumns(cs)


def clearness(ghi, clear_ghi) -> F.Column:
    """GHI over clear-sky GHI in [0, 1.5]; 0 when either is missing or the sky model gives 0."""
    ratio = F.try_divide(F.col(ghi), F.when(F.col(clear_ghi) != 0, F.col(clear_ghi)))
    return F.coalesce(clip(ratio, 0.0, CLEARNESS_MAX), F.lit(0.0))


def add_clearness(df: DataFrame) -> DataFrame:
    """``kt`` from weather GHI, ``csi`` from satellite GHI and ``ghi_clear_weighted``."""
    return df.withColumns(
        {
            "kt": clearness("ghi_openmeteo", "clear_ghi"),
            "csi": clearness("ghi_cams", "clear_ghi"),
            "ghi_clear_weighted": F.col("clear_ghi") * F.col("cos_zenith"),
        }
    )
