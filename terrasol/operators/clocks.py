"""Site clocks: mean solar time (UTC + lon/15 h, no equation of time) and civil wall-clock time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasol.functions.columns import shift_hours, wall_clock
from terrasol.operators.dims import site_dim


def solar_clock(ts_utc, lon) -> F.Column:
    """Naive mean solar time of a UTC instant at longitude ``lon``."""
    return shift_hours(ts_utc, F.col(lon) / F.lit(15.0)).cast("timestamp_ntz")


def utc_from_solar(ts_solar, lon) -> F.Column:
    """Inverse of :func:`solar_clock`: the UTC instant of a naive solar-clock time."""
    return shift_hours(F.col(ts_solar).cast("timestamp"), -F.col(lon) / F.lit(15.0))


def add_site_clocks(df: DataFrame, sites: DataFrame, ts: str = "ts", keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``ts_solar`` and ``ts_local`` to rows keyed by site; rows of unknown sites drop out."""
    had = set(df.columns)
    wanted = [c for c in ("lon", "tz", *keep) if c not in had]
    dim = site_dim(sites, *wanted)
    out = df.join(dim, "site_id", "inner")
    out = out.withColumns({"ts_solar": solar_clock(ts, "lon"), "ts_local": wall_clock(ts, "tz")})
    return out.drop(*[c for c in ("tz", "lon") if c in wanted and c not in keep])
