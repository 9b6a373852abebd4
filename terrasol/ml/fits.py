"""How fits are spread over a cluster: partitions by the size of the training rows, and independent fits side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Tree learners run several jobs for every tree: smaller partitions cost more to schedule than they save.
ROWS_PER_PARTITION = 100_000
# Beyond one partition for each core, partitions only grow, up to this many rows.
MOST_ROWS_PER_PARTITION = 1_000_000


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def partitions_for(spark: SparkSession, n: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partitions for ``n`` training rows: no small ones, and no more than cores unless they would get too large."""
    return max(1, min(cores(spark), -(-n // rows_per_partition)), -(-n // MOST_ROWS_PER_PARTITION))


def side_by_side(spark: SparkSession, jobs: list[Callable], partitions: int = 1) -> list:
    """Results of independent ``jobs`` in order.  As many run at once as cores are free when each keeps ``partitions`` busy."""
    pool = ThreadPoolExecutor(max(1, min(len(jobs), cores(spark) // partitions)))
    started = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    try:
        return [job.result() for job in started]
    finally:
        # After a failure the jobs under way end, and no others start.
        pool.shutdown(cancel_futures=True)


def spread(rows: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``rows`` cached in as many partitions as suit a tree learner; the caller unpersists them."""
    return rows.repartition(partitions_for(rows.sparkSession, rows.count(), rows_per_partition)).persist()
