"""Lines that many documents share, removed from all of them or from all but the first.

Two Bloom filters of a fixed size find what may repeat: one for lines seen once, one for lines seen
again.  Only the digests of lines in the second filter are shuffled, to be counted exactly.  A crowded
filter lets more lines through to the exact count and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasol.llm.batches import bound_batches

# Bits of a filter, as a power of two; a filter of 2^27 bits takes 16 MB and suits about 30 million lines.
FILTER_BITS = 27
# The filters are merged in segments of 2^17 bits.
SEGMENT_BITS = 17
# Up to so many digests of 16 bytes are sent to every worker; beyond, lines are looked up by a join.
MAX_SENT_LINES = 2_000_000


def line_keys(text: bytes) -> list[bytes]:
    """Lines without white space at their ends, with A-Z in lower case."""
    return [line.strip() for line in text.lower().split(b"\n")]


def line_digests(text: bytes, min_chars: int) -> list[bytes]:
    """Digest of each line's key; empty for keys of fewer code points."""
    digest = xxhash.xxh3_128_digest
    if min_chars <= 1:
        return [digest(key) if key or not min_chars else b"" for key in line_keys(text)]
    return [digest(key) if len(key.decode()) >= min_chars else b"" for key in line_keys(text)]


def filter_positions(digests: list[bytes]) -> np.ndarray:
    """Two positions in the filter for each digest."""
    return (np.frombuffer(b"".join(digests), "<u8") & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64).reshape(-1, 2)


def seen_in_partition(texts: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Filter positions by segment: of lines seen, and of those in two documents of this partition or more."""
    once: set[bytes] = set()
    twice: set[bytes] = set()

    def rows() -> Iterator[pa.RecordBatch]:
        marks = np.unique(np.concatenate([filter_positions(list(once)).ravel() << 1, filter_positions(list(twice)).ravel() << 1 | 1]))
        cuts = np.flatnonzero(np.diff(marks >> SEGMENT_BITS + 1)) + 1
        parts = np.split(marks, cuts) if len(marks) else []
        segments = pa.array([int(part[0] >> SEGMENT_BITS + 1) for part in parts], pa.int32())
        local = [(part & (2 << SEGMENT_BITS) - 1).astype("<u4").tobytes() for part in parts]
        yield pa.RecordBatch.from_arrays([segments, pa.array(local, pa.binary())], ["segment", "marks"])

    for batch in texts:
        for text in batch.column(0).cast(pa.binary()):
            own = {*line_digests(text.as_py() or b"", min_chars)} - {b""}
            twice |= own & once
            once |= own
        if len(once) > 1_000_000:  # what one part has seen once, another may have too
            yield from rows()
            once, twice = set(), set()
    yield from rows()


def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second filter, by segment: positions marked as seen again, or seen by two partitions or more."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen = once.setdefault(segment, np.zeros(1 << SEGMENT_BITS, bool))
            again = twice.setdefault(segment, np.zeros(1 << SEGMENT_BITS, bool))
            marks = np.frombuffer(packed, "<u4")
            first = marks[marks & 1 == 0] >> 1
            again[marks[marks & 1 == 1] >> 1] = True
            again[first[seen[first]]] = True
            seen[first] = True
    bits = [np.packbits(twice[segment], bitorder="little").tobytes() for segment in twice]
    yield pa.RecordBatch.from_arrays([pa.array(list(twice), pa.int32()), pa.array(bits, pa.binary())], ["segment", "bits"])


def repeated_filter(docs: DataFrame, text: str, min_chars: int) -> bytes:
    """Bloom filter of the lines that two documents or more may share; its size is fixed."""
    marks = docs.select(text).mapInArrow(lambda batches: seen_in_partition(batches, min_chars), "segment int, marks binary")
    merged = np.zeros((1 << FILTER_BITS - SEGMENT_BITS, 1 << SEGMENT_BITS - 3), np.uint8)
    segments = marks.repartition("segment").mapInArrow(merge_segments, "segment int, bits binary").toArrow()
    for segment, bits in zip(*(column.to_pylist() for column in segments.columns)):
        merged[segment] = np.frombuffer(bits, np.uint8)
    return merged.tobytes()


def suspected_lines(spark: SparkSession, repeated: bytes, min_chars: int):
    """Column function: digests of the lines of a text that the filter holds, each once."""
    sent = spark.sparkContext.broadcast(repeated)

    @F.arrow_udf("array<binary>")
    def suspects(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bits = np.frombuffer(sent.value, np.uint8)
        for texts in batches:
            found = []
            for text in texts.cast(pa.binary()):
                own = list({*line_digests(text.as_py() or b"", min_chars)} - {b""})
                at = filter_positions(own)
                held = (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=1)
                found.append([own[i] for i in np.flatnonzero(held)])
            yield pa.array(found, pa.list_(pa.binary()))

    return suspects


KEPT = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])


def without_lines(text: bytes, shared: dict[bytes, object], own_id: object, min_chars: int) -> dict:
    """What is left of a text whose row has ``own_id``; shared lines stay in the row that they name."""
    lines = text.split(b"\n")
    kept = [line for line, digest in zip(lines, line_digests(text, min_chars)) if digest not in shared or shared[digest] == own_id]
    return {"text": b"\n".join(kept).decode(), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)}


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, text: str = "text", max_sent: int = MAX_SENT_LINES, first_by: str | None = None
) -> DataFrame:
    """Replace every text by its lines that fewer than ``min_docs`` rows have; add n_lines and n_dropped.

    Lines are compared without white space at their ends and without regard to the case of A-Z; those of
    fewer than ``min_chars`` code points always stay.  NULL and empty texts are one empty line.  Columns
    named n_lines and n_dropped are replaced.

    With ``first_by``, the name of an id column, a shared line stays in the row with the smallest id of
    those that have it, so that no line is lost altogether.  Rows without an id keep it only if no row with
    an id has it.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    suspects = suspected_lines(spark, repeated_filter(docs, text, min_chars), min_chars)
    # Without an id column no row has the value that shared lines name.
    own_id, first_id = (F.col(first_by), F.min("own_id")) if first_by else (F.lit(False), F.lit(True))
    counted = docs.select(own_id.alias("own_id"), F.explode(suspects(F.col(text))).alias("line")).groupBy("line").agg(F.count("*").alias("count"), first_id.alias("first_id"))
    shared = counted.filter(F.col("count") >= min_docs).select("line", "first_id")
    first = shared.limit(max_sent + 1).toArrow()
    if first.num_rows <= max_sent:
        sent = spark.sparkContext.broadcast(first)

        @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
        def kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            dropped = dict(zip(*(column.to_pylist() for column in sent.value.columns)))
            for texts, ids in batches:
                yield pa.array([without_lines(value.as_py() or b"", dropped, own, min_chars) for value, own in zip(texts.cast(pa.binary()), ids.to_pylist())], KEPT)

        found = docs.withColumn("n_lines", kept(F.col(text), own_id))
    else:

        @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
        def kept_of(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for texts, ids, dropped in batches:
                rows = zip(texts.cast(pa.binary()), ids.to_pylist(), dropped.to_pylist())
                yield pa.array([without_lines(value.as_py() or b"", {line["line"]: line["first_id"] for line in lines or ()}, own, min_chars) for value, own, lines in rows], KEPT)

        # Which lines of a text are shared depends on the text alone, so its digest is the key.
        key = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
        by_text = docs.select(key.alias("n_dropped"), F.explode(suspects(F.col(text))).alias("line")).distinct()
        dropped = by_text.join(shared, "line").groupBy("n_dropped").agg(F.collect_list(F.struct("line", "first_id")).alias("n_lines"))
        keyed = docs.drop("n_lines").withColumn("n_dropped", key).join(dropped, "n_dropped", "left")
        found = keyed.withColumn("n_lines", kept_of(F.col(text), own_id, "n_lines"))
    names = [name for name in docs.columns if name not in ("n_lines", "n_dropped")]
    own = [F.col("n_lines.text").alias(name) if name == text else F.col(f"`{name}`") for name in names]
    return found.select(*own, "n_lines.n_lines", "n_lines.n_dropped")
