"""Hourly sensor rollups on each device's local clock, the live view with the open hour, and latest readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrasol.functions.columns import round_half_up, wall_clock
from terrasol.operators.clocks import solar_clock
from terrasol.operators.dims import broadcast_small

# Expected readings per hour (one every 300 s); completeness is count over this, not capped.
READINGS_PER_HOUR = 12
ROLLUP_COLUMNS = ["device_id", "hour_timestamp", "ghi_avg", "ghi_min", "ghi_max", "sample_count", "completeness"]


def device_zones(devices: DataFrame, sites: DataFrame) -> DataFrame:
    """device_id -> IANA zone of its site, checked small and broadcast."""
    return broadcast_small(devices.select("device_id", "site_id").join(sites.select("site_id", "tz"), "site_id").select("device_id", "tz"))


def valid_local_readings(decoded: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid readings of known devices, retransmissions counted once, with the local hour they fall in."""
    valid = decoded.filter(F.col("crc_valid") == 1).dropDuplicates(["device_id", "ts", "_hex"])
    out = valid.join(zones, "device_id", "inner")
    local = wall_clock("ts", "tz")
    return out.withColumns({"ts_local": local, "hour_local": F.date_trunc("hour", local).cast("timestamp_ntz")})


def hourly_rollup(readings: DataFrame, rounded: bool = True) -> DataFrame:
    """avg/min/max/count per device and local hour, labelled by the hour's end; completeness = count / 12."""
    agg = readings.groupBy("device_id", "hour_local").agg(
        F.avg("ghi_wm2").alias("ghi_avg"),
        F.min("ghi_wm2").alias("ghi_min"),
        F.max("ghi_wm2").alias("ghi_max"),
        F.count(F.lit(1)).cast("int").alias("sample_count"),
    )
    completeness = F.col("sample_count") / F.lit(float(READINGS_PER_HOUR))
    return agg.select(
        "device_id",
        (F.col("hour_local") + F.expr("INTERVAL 1 HOUR")).alias("hour_timestamp"),
        (round_half_up("ghi_avg", 3) if rounded else F.col("ghi_avg")).alias("ghi_avg"),
        "ghi_min",
        "ghi_max",
        "sample_count",
        (round_half_up(completeness, 3) if rounded else completeness).alias("completeness"),
    )


def live_hourly_view(stored: DataFrame, readings: DataFrame, zones: DataFrame, as_of) -> DataFrame:
    """Stored hours ending by ``as_of`` relabelled to their start, plus each device's open hour (unrounded)."""
    as_of_col = F.lit(as_of).cast("timestamp")
    z = zones.withColumn("_as_of_local", wall_clock(as_of_col, "tz"))
    closed = stored.join(z, "device_id").filter(F.col("hour_timestamp") <= F.col("_as_of_local"))
    closed = closed.select(
        "device_id",
        (F.col("hour_timestamp") - F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        *ROLLUP_COLUMNS[2:],
        F.lit(False).alias("is_open"),
    )
    open_rows = readings.filter(F.col("ts") <= as_of_col).join(z.select("device_id", "_as_of_local"), "device_id")
    open_rows = open_rows.filter(F.col("hour_local") == F.date_trunc("hour", "_as_of_local").cast("timestamp_ntz"))
    open_agg = hourly_rollup(open_rows, rounded=False).select(
        "device_id",
        (F.col("hour_timestamp") - F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        *ROLLUP_COLUMNS[2:],
        F.lit(True).alias("is_open"),
    )
    open_agg = open_agg.join(closed.select("device_id", "hour_start"), ["device_id", "hour_start"], "left_anti")
    return closed.unionByName(open_agg)


def latest_rows(decoded: DataFrame, n: int = 10, day=None, first_positive: int = 3) -> DataFrame:
    """Per device: the ``n`` newest readings (optionally within one day) and the first valid positive readings.

    ``row_number() <= k`` lets Spark apply a per-partition group limit before the
    shuffle, so even a device holding a large share of rows sends only k rows per task.
    """
    rows = decoded if day is None else decoded.filter(F.to_date("ts") == F.lit(day).cast("date"))
    newest = Window.partitionBy("device_id").orderBy(F.col("ts").desc(), F.col("reading_id").desc())
    latest = rows.withColumn("rank", F.row_number().over(newest)).filter(F.col("rank") <= n).withColumn("kind", F.lit("latest"))
    pos = decoded.filter((F.col("crc_valid") == 1) & (F.col("ghi_wm2") > 0))
    earliest = Window.partitionBy("device_id").orderBy(F.col("ts"), F.col("reading_id"))
    first = pos.withColumn("rank", F.row_number().over(earliest)).filter(F.col("rank") <= first_positive).withColumn(
        "kind", F.lit("first_positive")
    )
    cols = ["device_id", "kind", F.col("rank").cast("int").alias("rank"), "reading_id", "ts", "ghi_wm2"]
    return latest.select(*cols).unionByName(first.select(*cols))


def sensor_gaps(decoded: DataFrame, devices: DataFrame, sites: DataFrame, as_of, start) -> DataFrame:
    """Each device's closed local hours with fewer than 12 valid readings: ``gap`` is none without any reply, else short.

    Hours run from the later of ``start`` and the device's installation to the last one that ended by ``as_of``;
    an hour that a clock change skips is left out, one that it repeats counts once.  Devices of unknown sites drop out.
    """
    zones = broadcast_small(devices.join(sites.select("site_id", "tz"), "site_id").select("device_id", "installed_at", "tz"))
    end = F.lit(as_of).cast("timestamp")
    first = F.greatest(F.lit(start).cast("timestamp"), F.col("installed_at"))

    def hour_of(instant):
        return F.date_trunc("hour", wall_clock(instant, "tz")).cast("timestamp_ntz")

    # Half-hour steps meet every local hour, also those that a half-hour clock change cuts short.
    steps = F.sequence(first, end, F.expr("INTERVAL 30 MINUTES"))
    hours = zones.filter(first <= end).select(
        "device_id", hour_of(end).alias("_open"), F.explode(F.array_distinct(F.transform(steps, hour_of))).alias("hour_start")
    )
    hours = hours.filter(F.col("hour_start") < F.col("_open")).drop("_open")
    # Retransmissions are replies, but count as one reading.
    replies = decoded.groupBy("device_id", "ts", "_hex").agg(F.count(F.lit(1)).alias("n"), F.max("crc_valid").alias("valid"))
    counts = replies.join(zones.select("device_id", "tz"), "device_id").groupBy("device_id", hour_of("ts").alias("hour_start"))
    counts = counts.agg(F.sum("n").alias("replies"), F.count_if(F.col("valid") == 1).cast("int").alias("valid_samples"))
    out = hours.join(counts, ["device_id", "hour_start"], "left").fillna(0, ["replies", "valid_samples"])
    gap = F.when(F.col("replies") == 0, "none").otherwise("short")
    return out.filter(F.col("valid_samples") < READINGS_PER_HOUR).select("device_id", "hour_start", gap.alias("gap"), "replies", "valid_samples")


def changed_hours(before: DataFrame, now: DataFrame) -> DataFrame:
    """Rows of the rollup ``now`` that are new or differ from ``before``, with the earlier mean and count."""
    key = ["device_id", "hour_timestamp"]
    compared = ["ghi_avg", "ghi_min", "ghi_max", "sample_count"]
    old = before.select(*key, *[F.col(c).alias(f"{c}_before") for c in compared])
    both = now.join(old, key, "left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_before"))
    return both.filter(~same).withColumn("change", F.when(F.col("sample_count_before").isNull(), "new").otherwise("changed"))


def solar_hour_truth(decoded: DataFrame, devices: DataFrame, sites: DataFrame) -> DataFrame:
    """Mean valid GHI per site and solar-clock hour, stamped with the hour's end: first per device, then over devices."""
    where = broadcast_small(devices.select("device_id", "site_id").join(sites.select("site_id", "lon"), "site_id"))
    valid = decoded.filter(F.col("crc_valid") == 1).dropDuplicates(["device_id", "ts", "_hex"]).join(where, "device_id")
    end = F.date_trunc("hour", solar_clock("ts", "lon")).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")
    per_device = valid.groupBy("site_id", "device_id", end.alias("ts")).agg(F.avg("ghi_wm2").alias("mean_ghi"))
    return per_device.groupBy("site_id", "ts").agg(F.avg("mean_ghi").alias("truth"))


def score_against_truth(series: DataFrame, truth: DataFrame) -> DataFrame:
    """Errors of each source (site_id, source, ts, value) against ``truth``, ranked within the site by mean absolute error."""
    error = F.col("value") - F.col("truth")
    scores = series.join(truth, ["site_id", "ts"]).filter(error.isNotNull()).groupBy("site_id", "source").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias")
    )
    return scores.withColumn("rank", F.row_number().over(Window.partitionBy("site_id").orderBy("mae", "source")))
