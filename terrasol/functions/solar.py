"""Sun position, extraterrestrial and clear-sky irradiance, diffuse split and transposition.

All are built-in column arithmetic, so enrichment of a site x hour table stays in
whole-stage codegen.  Angles are degrees unless noted.

* Position: Michalsky (1988) low-precision algorithm, refraction by Saemundsson (1986).
* Extraterrestrial irradiance: Spencer (1971).
* Clear sky: Ineichen and Perez (2002) with Kasten and Young (1989) air mass.
* Diffuse split: Erbs, Klein and Duffie (1982).
* Plane of array: isotropic sky (Liu and Jordan 1963), ground albedo 0.25.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrasol.functions.columns import col

RAD = math.pi / 180.0

# Solar constant used by the Spencer series, W/m2.
SOLAR_CONSTANT = 1366.1
# Linke turbidity used when a site has none.
DEFAULT_LINKE_TURBIDITY = 3.0
# Ground reflectance used for the plane-of-array ground term.
ALBEDO = 0.25


def _sin(deg: Column) -> Column:
    return F.sin(deg * F.lit(RAD))


def _cos(deg: Column) -> Column:
    return F.cos(deg * F.lit(RAD))


def _pmod(x: Column, m: float) -> Column:
    return F.pmod(x, F.lit(m))


def sun_position(ts_utc, lat, lon) -> dict[str, Column]:
    """Zenith, apparent zenith, azimuth, elevation and apparent elevation at a UTC instant."""
    micros = F.unix_micros(col(ts_utc).cast("timestamp"))
    n = micros / F.lit(86_400e6) - F.lit(10957.5)
    utc_hours = F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3.6e9)
    mean_lon = _pmod(F.lit(280.460) + F.lit(0.9856474) * n, 360.0)
    anomaly = _pmod(F.lit(357.528) + F.lit(0.9856003) * n, 360.0)
    ecl_lon = _pmod(mean_lon + F.lit(1.915) * _sin(anomaly) + F.lit(0.020) * _sin(F.lit(2.0) * anomaly), 360.0)
    obliquity = F.lit(23.439) - F.lit(4e-7) * n
    ra = F.degrees(F.atan2(_cos(obliquity) * _sin(ecl_lon), _cos(ecl_lon)))
    dec = F.degrees(F.asin(_sin(obliquity) * _sin(ecl_lon)))
    gmst = _pmod(F.lit(6.697375) + F.lit(0.0657098242) * n + utc_hours, 24.0)
    hour_angle = _pmod(F.lit(15.0) * gmst + col(lon) - ra + F.lit(180.0), 360.0) - F.lit(180.0)
    phi = col(lat)
    sin_el = _sin(dec) * _sin(phi) + _cos(dec) * _cos(phi) * _cos(hour_angle)
    el = F.degrees(F.asin(F.least(F.greatest(sin_el, F.lit(-1.0)), F.lit(1.0))))
    az = _pmod(
        F.degrees(
            F.atan2(
                -_cos(dec) * _sin(hour_angle),
                _sin(dec) * _cos(phi) - _cos(dec) * _sin(phi) * _cos(hour_angle),
            )
        ),
        360.0,
    )
    refraction = F.when(
        el > F.lit(-0.83),
        F.lit(1.02) / (F.lit(60.0) * F.tan((el + F.lit(10.3) / (el + F.lit(5.11))) * F.lit(RAD))),
    ).otherwise(F.lit(0.0))
    app_el = el + refraction
    return {
        "zenith": F.lit(90.0) - el,
        "apparent_zenith": F.lit(90.0) - app_el,
        "azimuth": az,
        "elevation": el,
        "apparent_elevation": app_el,
    }


def extraterrestrial(ts_utc) -> Column:
    """Top-of-atmosphere normal irradiance on the UTC day of year (Spencer 1971)."""
    doy = F.dayofyear(col(ts_utc).cast("timestamp"))
    b = F.lit(2.0 * math.pi) * (doy - F.lit(1)) / F.lit(365.0)
    return F.lit(SOLAR_CONSTANT) * (
        F.lit(1.00011)
        + F.lit(0.034221) * F.cos(b)
        + F.lit(0.00128) * F.sin(b)
        + F.lit(0.000719) * F.cos(F.lit(2.0) * b)
        + F.lit(0.000077) * F.sin(F.lit(2.0) * b)
    )


def clear_sky(zenith, altitude, linke, e0) -> dict[str, Column]:
    """Ineichen-Perez clear-sky GHI, DNI and DHI; all 0 when the sun is at or below the horizon."""
    z = col(zenith)
    h = col(altitude)
    tl = F.coalesce(col(linke), F.lit(DEFAULT_LINKE_TURBIDITY))
    up = z < F.lit(90.0)
    zc = F.least(z, F.lit(89.999))
    cosz = _cos(zc)
    f1 = F.exp(-h / F.lit(8000.0))
    f2 = F.exp(-h / F.lit(1250.0))
    am = F.exp(-h / F.lit(8434.5)) / (cosz + F.lit(0.50572) * F.pow(F.lit(96.07995) - zc, F.lit(-1.6364)))
    ghi = (
        (F.lit(0.868) + F.lit(5.09e-5) * h)
        * col(e0)
        * cosz
        * F.exp(-(F.lit(0.0387) + F.lit(3.92e-5) * h) * am * (f1 + f2 * (tl - F.lit(1.0))))
    )
    ghi = F.greatest(ghi, F.lit(0.0))
    dni_a = (F.lit(0.664) + F.lit(0.163) / f1) * col(e0) * F.exp(F.lit(-0.09) * am * (tl - F.lit(1.0)))
    dni_b = ghi * (F.lit(1.0) - (F.lit(0.1) - F.lit(0.2) * F.exp(-tl)) / (F.lit(0.1) + F.lit(0.882) / f1)) / cosz
    dni = F.greatest(F.least(dni_a, dni_b), F.lit(0.0))
    dhi = ghi - dni * cosz
    zero = F.lit(0.0)
    return {
        "clear_ghi": F.when(up, ghi).otherwise(zero),
        "clear_dni": F.when(up, dni).otherwise(zero),
        "clear_dhi": F.when(up, dhi).otherwise(zero),
    }


def erbs_split(ghi, zenith, e0) -> dict[str, Column]:
    """Split GHI into DNI and DHI with the Erbs diffuse-fraction correlation."""
    g = col(ghi)
    z = col(zenith)
    cosz = _cos(z)
    k = F.try_divide(g, col(e0) * F.greatest(cosz, F.lit(0.065)))
    k = F.least(F.greatest(k, F.lit(0.0)), F.lit(1.0))
    frac = (
        F.when(k <= F.lit(0.22), F.lit(1.0) - F.lit(0.09) * k)
        .when(
            k <= F.lit(0.8),
            F.lit(0.9511)
            - F.lit(0.1604) * k
            + F.lit(4.388) * F.pow(k, 2)
            - F.lit(16.638) * F.pow(k, 3)
            + F.lit(12.336) * F.pow(k, 4),
        )
        .otherwise(F.lit(0.165))
    )
    dhi = g * frac
    dni = F.try_divide(g - dhi, cosz)
    night = z > F.lit(87.0)
    return {
        "dni": F.when(g.isNull(), None).when(night, F.lit(0.0)).otherwise(dni),
        "dhi": F.when(g.isNull(), None).when(night, g).otherwise(dhi),
    }


def plane_of_array(ghi, dni, dhi, zenith, azimuth, tilt, panel_azimuth) -> Column:
    """Isotropic-sky irradiance on a tilted plane (beam + sky diffuse + ground reflection)."""
    z = col(zenith)
    cos_aoi = _cos(z) * _cos(col(tilt)) + _sin(z) * _sin(col(tilt)) * _cos(col(azimuth) - col(panel_azimuth))
    beam = col(dni) * F.greatest(cos_aoi, F.lit(0.0))
    sky = col(dhi) * (F.lit(1.0) + _cos(col(tilt))) / F.lit(2.0)
    ground = F.lit(ALBEDO) * col(ghi) * (F.lit(1.0) - _cos(col(tilt))) / F.lit(2.0)
    return beam + sky + ground
