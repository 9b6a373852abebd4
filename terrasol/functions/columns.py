"""Small NULL-aware column helpers.

Spark's ``least``/``greatest`` skip NULL, so a clip built from them would turn a
missing value into a bound; ``clip`` here keeps NULL as NULL.  Rounding uses
``floor(x * 10^k + 0.5) / 10^k`` so the same arithmetic can be written in any SQL
engine and give the same digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker the weather provider uses for "no value".
MISSING_MARKER = -999.0


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c, lo=None, hi=None) -> Column:
    """Bound a value to [lo, hi]; NULL stays NULL."""
    c = col(c)
    out = c
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(out.cast("double"))


def round_half_up(c, digits: int) -> Column:
    """Round half up (towards +inf at exact halves) to ``digits`` decimals."""
    scale = float(10 ** digits)
    return F.floor(col(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def missing_to_null(c) -> Column:
    """Turn the provider's -999 marker and NaN into NULL."""
    c = col(c)
    return F.when(F.isnan(c) | (c == F.lit(MISSING_MARKER)), F.lit(None).cast("double")).otherwise(c)


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a timestamp or (UTC-session) timestamp_ntz."""
    return F.unix_micros(col(c).cast("timestamp"))


def ntz_from_micros(c) -> Column:
    """A naive timestamp from microseconds since 1970-01-01 (UTC session)."""
    return F.timestamp_micros(col(c)).cast("timestamp_ntz")


def shift_hours(c, hours) -> Column:
    """Add a (fractional) number of hours to a timestamp, rounded to the microsecond."""
    return F.timestamp_add("MICROSECOND", F.round(col(hours) * F.lit(3.6e9)).cast("long"), col(c))


def round_to_hour_half_even(c) -> Column:
    """Nearest hour of a naive timestamp; exact halves go to the even hour (00:30 -> 00:00, 01:30 -> 02:00)."""
    hours = F.bround(epoch_micros(c) / F.lit(3.6e9), 0).cast("long")
    return ntz_from_micros(hours * F.lit(3_600_000_000))


def wall_clock(ts, tz) -> Column:
    """Wall-clock time of a UTC instant in an IANA zone, as timestamp_ntz."""
    return F.convert_timezone(F.lit("UTC"), col(tz), col(ts).cast("timestamp_ntz"))


def strip_ws(c) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF (``trim`` keeps tabs)."""
    return F.regexp_replace(col(c), r"^[\s]+|[\s]+$", "")
