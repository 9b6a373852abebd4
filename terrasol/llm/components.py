"""Connected components of a graph given as links between longs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasol.plans.common import write_and_reload


def component_ids(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node (component) that each node can reach, for all nodes with links (a, b).

    Alternates two steps until nothing changes: every node hands the smallest node it knows to its larger
    neighbours, then to its smaller ones.  Links become stars around the smallest nodes in a number of
    rounds that grows with the logarithm of the graph.  Every round is written to shared storage.
    """
    current = write_and_reload(spark, star_step(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), small=True), "links")
    before = None
    while True:
        # Stars leave every link as it is; sums over the links tell when that is so.
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(current.select("b", "b").distinct())
        before = state
        current = write_and_reload(spark, star_step(star_step(current, small=False), small=True), "links")


def star_step(links: DataFrame, small: bool) -> DataFrame:
    """Links (a, b), a > b, with the smallest neighbour handed on to the smaller (or else the larger) neighbours of each node."""
    known = links.select("a", "b") if small else links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = known.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    met = known.join(least, "a")
    if small:
        handed = met.select(F.col("b").alias("x"), "least").unionAll(least.select(F.col("a").alias("x"), "least"))
    else:
        handed = met.filter("b > a").select(F.col("b").alias("x"), "least")
    return handed.filter("x <> least").select(F.greatest("x", "least").alias("a"), F.least("x", "least").alias("b")).distinct()
