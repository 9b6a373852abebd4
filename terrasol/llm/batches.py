"""How many texts go to Python at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Texts are large rows: a batch of Spark's usual size can take more memory than a worker has.
MAX_TEXTS = 500


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's batch size to MAX_TEXTS rows if it is larger or without a limit."""
    rows = int(spark.conf.get(ROWS))
    if rows <= 0 or rows > MAX_TEXTS:
        spark.conf.set(ROWS, str(MAX_TEXTS))


def joined(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least so many, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(part.num_rows for part in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)
