"""Streaming hourly sensor rollups: append mode with a watermark, and update mode upserted per batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasol.functions.columns import round_half_up
from terrasol.operators.dims import broadcast_small
from terrasol.operators.forecasts import upsert_table
from terrasol.operators.sensors import READINGS_PER_HOUR, ROLLUP_COLUMNS, hourly_rollup, valid_local_readings
from terrasol.sources.sensors import RAW_COLUMNS, decode_sensor_frames


def _hourly_from_stream(stream: DataFrame, zones: DataFrame, lateness: str) -> DataFrame:
    """Decoded valid readings keyed by device and the UTC instant their local hour ends (the event time)."""
    dec = decode_sensor_frames(stream).filter(F.col("crc_valid") == 1).join(broadcast_small(zones), "device_id")
    local_start = F.date_trunc("hour", F.from_utc_timestamp("ts", F.col("tz")))
    end_local = local_start + F.expr("INTERVAL 1 HOUR")
    rows = dec.withColumns(
        {
            "hour_timestamp": end_local.cast("timestamp_ntz"),
            "hour_end": F.to_utc_timestamp(end_local, F.col("tz")),
        }
    )
    # An hour ends up to an hour after its readings, and the watermark must not run ahead of these.
    rows = rows.withWatermark("hour_end", f"{lateness} 1 hour").dropDuplicatesWithinWatermark(["device_id", "ts", "_hex"])
    return rows.groupBy("device_id", "hour_end", "hour_timestamp").agg(
        F.avg("ghi_wm2").alias("ghi_avg"),
        F.min("ghi_wm2").alias("ghi_min"),
        F.max("ghi_wm2").alias("ghi_max"),
        F.count(F.lit(1)).cast("int").alias("sample_count"),
    )


def _finish(agg: DataFrame) -> DataFrame:
    return agg.select(
        "device_id",
        "hour_timestamp",
        round_half_up("ghi_avg", 3).alias("ghi_avg"),
        "ghi_min",
        "ghi_max",
        "sample_count",
        round_half_up(F.col("sample_count") / F.lit(float(READINGS_PER_HOUR)), 3).alias("completeness"),
    )


def run_hourly_append(spark: SparkSession, source: str, schema, zones: DataFrame, out: str, lateness: str = "2 hours", files_per_batch: int = 1) -> None:
    """Two checkpointed queries over the landed replies: raw decoded rows appended to ``out/raw``, and
    each device-hour emitted once to ``out/hourly`` when the watermark passes its end.
    Rerunning resumes from the checkpoints: nothing is lost and no hour is written twice.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    raw = decode_sensor_frames(stream).select(*RAW_COLUMNS)
    q1 = raw.writeStream.format("parquet").option("checkpointLocation", f"{out}/_chk_raw").trigger(availableNow=True).start(f"{out}/raw")
    hourly = _finish(_hourly_from_stream(stream, zones, lateness))
    q2 = (
        hourly.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{out}/_chk_hourly")
        .trigger(availableNow=True)
        .start(f"{out}/hourly")
    )
    q1.awaitTermination()
    q2.awaitTermination()


def close_open_hours(spark: SparkSession, out: str, zones: DataFrame) -> DataFrame:
    """End of input: hours still open in the stream are rolled up from the raw table the stream wrote.

    Hours already emitted are left as emitted (late readings that arrived after their
    hour closed stay only in the raw table).
    """
    from terrasol.functions.modbus import clean_hex

    emitted = spark.read.parquet(f"{out}/hourly")
    raw = spark.read.parquet(f"{out}/raw").withColumn("_hex", clean_hex("raw_response"))
    pending = hourly_rollup(valid_local_readings(raw, zones)).join(emitted.select("device_id", "hour_timestamp"), ["device_id", "hour_timestamp"], "left_anti")
    return emitted.select(*ROLLUP_COLUMNS).unionByName(pending.select(*ROLLUP_COLUMNS))


def add_readings(spark: SparkSession, frames: DataFrame, zones: DataFrame, out: str) -> None:
    """Add replies to the readings kept in ``out/readings``, and replace the hours they fall in in ``out/table``.

    Both tables are partitioned by the local month of the hour's end.  Hours are counted again from their kept readings, so a reading changes
    its hour however late it is, and replies that come again, also in a repeated batch, count once.
    """
    columns = ["device_id", "ts", "_hex", "ghi_wm2", "hour_local"]
    month = F.date_format(F.col("hour_local") + F.expr("INTERVAL 1 HOUR"), "yyyy-MM").alias("hour_month")
    rows = valid_local_readings(decode_sensor_frames(frames), zones).select(*columns, month).persist()
    months = [r["hour_month"] for r in rows.select("hour_month").distinct().collect()]
    if months:
        rows.write.mode("append").partitionBy("hour_month").parquet(f"{out}/readings")
        hour = ["device_id", "hour_local"]
        kept = spark.read.schema(rows.schema).parquet(f"{out}/readings").filter(F.col("hour_month").isin(months))
        kept = kept.join(rows.select(*hour).distinct(), hour, "left_semi").dropDuplicates(["device_id", "ts", "_hex"])
        hours = hourly_rollup(kept).withColumn("hour_month", F.date_format("hour_timestamp", "yyyy-MM")).persist()
        upsert_table(spark, hours, f"{out}/table", ["device_id", "hour_timestamp"], "hour_month", f"{out}/staging/{uuid.uuid4().hex}")
        hours.unpersist()
    rows.unpersist()


def run_hourly_upserts(spark: SparkSession, source: str, schema, zones: DataFrame, out: str, files_per_batch: int = 1) -> None:
    """After each micro-batch the device-hours that it changed replace their rows in ``out/table``.

    Rerunning resumes from the checkpoint.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    q = (
        stream.writeStream.foreachBatch(lambda batch, _: add_readings(batch.sparkSession, batch, zones, out))
        .option("checkpointLocation", f"{out}/_chk")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
