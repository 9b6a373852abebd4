"""Landed API payloads: point-API radiation maps and hourly parallel-array weather payloads, and camera byte captures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasol.functions.columns import MISSING_MARKER

# Fallback-source parameter -> clean radiation column.  GHI drives the rows.
RADIATION_PARAMETERS = [
    ("ALLSKY_SFC_SW_DWN", "ghi_cams"),
    ("CLRSKY_SFC_SW_DWN", "clear_sky_ghi_cams"),
    ("ALLSKY_SFC_SW_DNI", "dni_cams"),
    ("ALLSKY_SFC_SW_DIFF", "dhi_cams"),
    ("ALLSKY_SFC_SW_DIRH", "bhi_cams"),
]
# Columns of the primary source that the fallback cannot supply.
PADDED_COLUMNS = ["clear_sky_dni_cams", "clear_sky_dhi_cams", "toa_irradiance"]
HOUR_KEY_FORMAT = "yyyyMMddHH"
PAYLOAD_SCHEMA = "properties struct<parameter: map<string, map<string, double>>>"


def _missing(c) -> F.Column:
    return F.when(F.isnan(c) | (c == F.lit(MISSING_MARKER)), F.lit(None).cast("double")).otherwise(c)


def scan_radiation_payloads(payloads: DataFrame) -> DataFrame:
    """One row per site and hour key of the GHI parameter; bad keys dropped, -999/absent as NULL.

    Input: ``site_id`` and ``payload`` (JSON text).  ``ts`` is the key's hour as a
    naive time; the three columns the fallback lacks are NULL so the result unions with
    the primary source.  Of values under a repeated key the last one counts.
    """
    parsed = payloads.select("site_id", F.explode(F.from_json("payload", PAYLOAD_SCHEMA)["properties"]["parameter"]).alias("name", "hours"))
    rows = parsed.select("site_id", "name", F.posexplode(F.map_entries("hours")).alias("place", "entry")).select(
        "site_id", "name", "place", F.col("entry.key").alias("key"), _missing(F.col("entry.value")).alias("value")
    )
    hour = F.when(F.col("key").rlike("^[0-9]{10}$"), F.try_to_timestamp("key", F.lit(HOUR_KEY_FORMAT))).cast("timestamp_ntz")
    hourly = rows.withColumn("ts", hour).filter("ts is not null").groupBy("site_id", "ts")
    values = {column: F.col("name") == name for name, column in RADIATION_PARAMETERS}
    out = hourly.agg(
        F.max(values["ghi_cams"]).alias("has_ghi"),
        *[F.max_by(F.when(mine, F.col("value")), F.when(mine, F.col("place"))).alias(column) for column, mine in values.items()],
    ).filter("has_ghi")
    out = out.withColumns({c: F.lit(None).cast("double") for c in PADDED_COLUMNS})
    return out.select("site_id", "ts", "ghi_cams", "dhi_cams", "dni_cams", "bhi_cams", "clear_sky_ghi_cams", *PADDED_COLUMNS)


def scan_hourly_payloads(payloads: DataFrame, variables: list[str]) -> DataFrame:
    """Expand (start, end, interval, one array per variable) into timestamped rows on [start, end)."""
    first = variables[0]
    rows = payloads.select("site_id", "start", "end", "interval", *variables, F.posexplode(first).alias("pos", "_first"))
    ts_sec = F.col("start") + F.col("pos") * F.col("interval")
    rows = rows.filter(ts_sec < F.col("end"))
    return rows.select(
        "site_id",
        F.timestamp_seconds(ts_sec).alias("ts"),
        *[_missing(F.try_element_at(F.col(v), F.col("pos") + 1).cast("double")).alias(v) for v in variables],
    )


# Image start and end markers inside a byte capture.
FRAME_PATTERN = "(?s)\\u00ff\\u00d8.*?(?:\\u00ff\\u00d9|\\z)"
END_MARKER = "\u00ff\u00d9"


def split_capture_frames(captures: DataFrame) -> DataFrame:
    """One numbered row per span from a start marker to the next end marker (inclusive).

    Bytes are viewed as ISO-8859-1 text so a regular expression can find the
    markers; noise between frames is dropped; an unterminated tail is emitted with
    ``complete`` false.
    """
    text = F.decode("content", "ISO-8859-1")
    frames = captures.select("device_id", "capture_id", F.posexplode(F.regexp_extract_all(text, F.lit(FRAME_PATTERN), 0)).alias("pos", "f"))
    frame = F.encode("f", "ISO-8859-1")
    return frames.select(
        "device_id",
        "capture_id",
        (F.col("pos") + 1).cast("int").alias("frame_no"),
        frame.alias("frame"),
        F.length(frame).alias("n_bytes"),
        F.col("f").endswith(END_MARKER).alias("complete"),
    )
