"""Per-patient glucose window kept as streaming state (applyInPandasWithState)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from terrasol.operators.glucose import DEFAULT_BASAL, WINDOW_MINUTES, WINDOW_READINGS
from terrasol.sources.glucose import parse_glucose_log

OUTPUT_SCHEMA = "log_id long, patient_id string, time timestamp_ntz, window array<double>, slope double, basal double"
STATE_SCHEMA = "window array<double>, basal double, last_time timestamp_ntz"
# State has no timeout: a processing-time timeout keeps an availableNow trigger scheduling empty
# batches forever, and a patient's state is only twelve values, a basal rate and a time.


def _advance(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        window, basal, last_time = state.get
        window = list(window)
    else:
        window, basal, last_time = [0.0] * WINDOW_READINGS, DEFAULT_BASAL, None
    # Arrival (log_id) order: a reading that is not newer than the last one seen is dropped,
    # even when a later micro-batch boundary would have let a time sort reorder it.
    rows = pd.concat([b for b in batches if len(b)]).sort_values("log_id")
    out = []
    for r in rows.itertuples(index=False):
        t = pd.Timestamp(r.time)
        if last_time is not None and t <= pd.Timestamp(last_time):
            continue
        window = [float(r.glucose)] + window[: WINDOW_READINGS - 1]
        if r.basal_rate is not None and not pd.isna(r.basal_rate):
            basal = float(r.basal_rate)
        last_time = t
        out.append((int(r.log_id), key[0], t, list(window), (window[0] - window[-1]) / WINDOW_MINUTES, basal))
    state.update((window, basal, last_time.to_pydatetime() if last_time is not None else None))
    if out:
        yield pd.DataFrame(out, columns=["log_id", "patient_id", "time", "window", "slope", "basal"])


def run_glucose_state(spark: SparkSession, source: str, schema, out: str, files_per_batch: int = 1) -> None:
    """Stream landed log rows, keep each patient's window as state, append one row per kept reading."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    readings = parse_glucose_log(stream)
    result = readings.groupBy("patient_id").applyInPandasWithState(
        _advance, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    q = result.writeStream.outputMode("append").format("parquet").option("checkpointLocation", f"{out}/_chk").trigger(availableNow=True).start(f"{out}/rows")
    q.awaitTermination()


def read_rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/rows").select("log_id", "patient_id", "time", "window", "slope", "basal")


