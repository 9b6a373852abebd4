"""Exact duplicates among whole texts, by a tree merge of sorted digest runs.

Every scan partition yields one run: its digests in order, each once, with the best identifier and the
number of rows.  In each round, runs whose numbers agree after dropping the lowest bits are exchanged by
digest range and merged, so that a digest that a third of all rows share is already down to one entry
per run before anything is shuffled, and to a few entries in every later round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasol.llm.batches import bound_batches
from terrasol.plans.common import write_and_reload

BLANKS = b" \t\n\x0b\x0c\r"
# Runs that one round merges into one, as a power of two.
ROUND_BITS = 4


def text_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """SHA-256 and length of the text without white space, and the code points of the whole text."""
    for texts in batches:
        plain = [(text.as_py() or b"").translate(None, BLANKS) for text in texts.cast(pa.binary())]
        digests = pa.array([hashlib.sha256(text).digest() for text in plain], pa.binary())
        sizes = pa.array([len(text) for text in plain], pa.int64())
        chars = pc.fill_null(pc.utf8_length(texts), 0).cast(pa.int64())
        yield pa.StructArray.from_arrays([digests, sizes, chars], ["digest", "size", "chars"])


def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by run, digest, size and preference: the first of each digest, with the sum of ``n``.

    Entries are merged only if run, digest and text size agree.  Only the last entry is held back between batches.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        rows = table.num_rows
        if not rows:
            continue
        new = np.zeros(rows, bool)
        new[0] = True
        for name in ("run", "digest", "size"):
            column = table[name].combine_chunks()
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        totals = np.add.reduceat(table["n"].to_numpy(), starts)
        merged = table.take(pa.array(starts)).set_column(table.column_names.index("n"), table.schema.field("n"), pa.array(totals))
        *whole, held = merged.slice(0, len(starts) - 1).to_batches() + merged.slice(len(starts) - 1).combine_chunks().to_batches()
        yield from whole
    if held is not None:
        yield held


def merge_runs(entries: DataFrame, runs: int) -> DataFrame:
    """One entry per digest from sorted runs numbered below ``runs``."""
    order = ["run", "digest", "size", F.desc("chars"), F.asc_nulls_last("id")]
    merged = entries.sortWithinPartitions(*order).mapInArrow(merge_sorted, entries.schema)
    while runs > 1:
        exchanged = merged.withColumn("run", F.shiftright("run", ROUND_BITS)).repartition("run", F.substring("digest", 1, 2))
        merged = exchanged.sortWithinPartitions(*order).mapInArrow(merge_sorted, entries.schema)
        runs = (runs - 1 >> ROUND_BITS) + 1
    return merged.drop("run")


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, digest (SHA-256 of the text without white space).

    Texts are equal if they are after deleting spaces, tabs and line ends; NULL counts as empty.  Of equal
    texts, the row with the most code points stays, then the one with the smallest id (NULL last); of rows
    that agree in all of this, one stays.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    found = docs.select(F.col(doc_id).alias("id"), F.arrow_udf(text_digests, "struct<digest: binary, size: bigint, chars: bigint>")(F.col(text)).alias("t")).select("id", "t.*")
    rows = write_and_reload(spark, found.withColumn("run", F.spark_partition_id()), "text_digests")
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    best = merge_runs(rows.withColumn("n", F.lit(1).cast("long")), runs).select(
        "digest", "size", F.col("chars").alias("keep_chars"), F.col("id").alias("keep_id"), F.col("n").alias("group_size")
    )
    alike = rows.groupBy("id", "digest", "size", "chars").agg(F.count("*").cast("int").alias("copies"))
    stays = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    each = alike.join(best, ["digest", "size"]).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return each.select("id", "keep_id", "group_size", (stays & (F.col("copy") == 1)).alias("kept"), "digest")
