"""Train/validation/test splits: chronological with embargo, by position, and seeded stratified."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrasol.operators.dims import broadcast_small

# Rows dropped at the start of validation and test so lags cannot see across a cut.
DEFAULT_EMBARGO_ROWS = 168


def embargo_split(
    df: DataFrame,
    cut1: dt.datetime,
    cut2: dt.datetime,
    embargo: int = DEFAULT_EMBARGO_ROWS,
    entity: str = "site_id",
    ts: str = "ts",
    keep_embargoed: bool = False,
) -> DataFrame:
    """``split`` = train (ts <= cut1), validation (cut1 < ts <= cut2) or test.

    The first ``embargo`` rows of the last two are dropped per entity, or kept with a NULL split.
    """
    c1 = F.lit(cut1).cast("timestamp_ntz")
    c2 = F.lit(cut2).cast("timestamp_ntz")
    t = F.col(ts)
    out = df.withColumn(
        "split", F.when(t <= c1, F.lit("train")).when(t <= c2, F.lit("validation")).otherwise(F.lit("test"))
    )
    w = Window.partitionBy(entity, "split").orderBy(ts)
    out = out.withColumn("_pos", F.row_number().over(w))
    keep = (F.col("split") == "train") | (F.col("_pos") > F.lit(embargo))
    if keep_embargoed:
        return out.withColumn("split", F.when(keep, F.col("split"))).drop("_pos")
    return out.filter(keep).drop("_pos")


def fraction_split(df: DataFrame, train: float = 0.7, validation: float = 0.85, entity: str = "site_id", ts: str = "ts") -> DataFrame:
    """Chronological split by row position: < floor(0.7 n) train, < floor(0.85 n) validation, else test."""
    w = Window.partitionBy(entity).orderBy(ts)
    n = F.count(F.lit(1)).over(Window.partitionBy(entity))
    pos = F.row_number().over(w) - F.lit(1)
    out = df.withColumns({"_pos": pos, "_n": n})
    split = (
        F.when(F.col("_pos") < F.floor(F.col("_n") * F.lit(train)), F.lit("train"))
        .when(F.col("_pos") < F.floor(F.col("_n") * F.lit(validation)), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return out.withColumn("split", split).drop("_pos", "_n")


# Hash buckets per label used to find each label's cut without sorting the whole label.
SPLIT_BUCKETS_BITS = 12


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded split within each label: exactly round_half_up(share x count) rows of each label are test.

    Rows are ordered by (xxhash64(seed, key), key) within their label and the first
    ``n_test`` are test, so membership depends only on the seed and the row key.
    The cut is found without sorting a whole label in one task: the top bits of the
    hash give 4096 buckets per label, a small (label, bucket) count table locates the
    one bucket holding each label's cut, and only rows of that bucket are ranked.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    rows = df.filter(F.col(label).isNotNull()).withColumns(
        {"_h": h, "_bucket": F.shiftright(h, 64 - SPLIT_BUCKETS_BITS)}
    )
    counts = rows.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    per_label = Window.partitionBy(label)
    ordered = per_label.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    cuts = counts.withColumns(
        {
            "_n_test": F.floor(F.sum("_c").over(per_label) * F.lit(test_share) + F.lit(0.5)),
            "_before": F.coalesce(F.sum("_c").over(ordered), F.lit(0)),
        }
    ).select(
        label,
        "_bucket",
        F.when(F.col("_before") + F.col("_c") <= F.col("_n_test"), F.lit("test"))
        .when(F.col("_before") >= F.col("_n_test"), F.lit("train"))
        .alias("_whole"),
        (F.col("_n_test") - F.col("_before")).alias("_need"),
    )
    tagged = rows.join(broadcast_small(cuts), [label, "_bucket"], "inner")
    settled = tagged.filter(F.col("_whole").isNotNull()).withColumn("split", F.col("_whole"))
    w = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    edge = tagged.filter(F.col("_whole").isNull()).withColumn(
        "split", F.when(F.row_number().over(w) <= F.col("_need"), F.lit("test")).otherwise(F.lit("train"))
    )
    return settled.unionByName(edge).drop("_h", "_bucket", "_whole", "_need")