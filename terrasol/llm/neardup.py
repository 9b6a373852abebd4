"""Near duplicates by SimHash: fingerprints of word shingles, linked when few bits differ.

Two fingerprints that differ in at most ``max_bits`` bits agree in full on some of the slices that 64
bits are cut into, so only fingerprints that share two slices are compared.  Within such a bucket they are stored
as bit planes, one machine word for the same bit of 64 fingerprints: the distances of a whole block of pairs are
counted with carry-save additions, and the block is left as soon as all of them exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from terrasol.llm.batches import bound_batches
from terrasol.llm.components import component_ids
from terrasol.operators.dims import broadcast_small
from terrasol.plans.common import write_and_reload

SEED = 42
# Slices that must agree beside the ones that may differ; more of them make smaller buckets and more copies.
AGREEING_SLICES = 2
# Larger buckets are cut into blocks of this many fingerprints, and every two blocks are compared in a task of their own.
BLOCK = 4096
# Names of documents to leave out, of about 20 bytes, that are sent to every task at most; more are joined by a shuffle.
MAX_SENT = 500_000

BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set if more than half of the shingle hashes have it; no words: 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle_words, len(words))
    starts = [0, *ends[: len(words) - width].tolist()]
    shingles = map(joined.__getitem__, map(slice, starts, (ends[width - 1 :] - 1).tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(starts))
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(texts: Iterator[pa.Array], shingle_words: int) -> Iterator[pa.Array]:
    for batch in texts:
        found = np.array([fingerprint(text.as_py() or b"", shingle_words) for text in batch.cast(pa.binary())], np.uint64)
        yield pa.array(found.view(np.int64), pa.int64())


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """64-bit fingerprint as a long; NULL counts as an empty text."""

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return fingerprints(batches, shingle_words)

    return F.arrow_udf(of, "bigint")(text)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Plane k holds bit k of all values, 64 to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """Planes of the values ``by`` places further on."""
    words, bits = divmod(by, 64)
    moved = np.zeros_like(planes)
    moved[..., : planes.shape[-1] - words] = planes[..., words:]
    if bits:
        moved >>= np.uint64(bits)
        moved[..., : planes.shape[-1] - words - 1] |= planes[..., words + 1 :] << np.uint64(64 - bits)
    return moved


def near(planes: np.ndarray, others: np.ndarray, wanted: np.ndarray, max_bits: int) -> np.ndarray:
    """Of the wanted lanes, those whose distance is at most ``max_bits``; all distances are counted at once."""
    digits = (max_bits + 4).bit_length()  # enough for the planes between two looks at the limit
    counter = [np.zeros_like(wanted) for _ in range(digits)]
    for at, (mine, theirs) in enumerate(zip(planes, others)):
        carry = mine ^ theirs
        for digit in range(digits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        if at & 3 == 3:
            above, equal = np.zeros_like(wanted), ~np.zeros_like(wanted)
            for digit in reversed(range(digits)):
                if max_bits >> digit & 1:
                    equal &= counter[digit]
                else:
                    above |= equal & counter[digit]
                    equal &= ~counter[digit]
            wanted = wanted & ~above
            if not wanted.any():
                break
            for count in counter:
                count &= wanted  # the others would overflow
    return wanted


def lanes(mask: np.ndarray, count: int) -> np.ndarray:
    return np.unpackbits(mask.view(np.uint8), bitorder="little", count=count)


def find(parents: np.ndarray, i: int) -> int:
    while parents[i] != i:
        parents[i] = i = parents[parents[i]]
    return i


def bucket_links(values: np.ndarray, buckets: np.ndarray, sides: np.ndarray, max_bits: int) -> np.ndarray:
    """For values sorted by bucket, the place of another one that each is linked to, directly or through others.

    Value i is compared with value i + 1, then i + 2 and so on, all i at once, as long as a bucket is that
    large.  ``sides`` are 0 or 1 where a task compares two blocks, else 2: values of the same side 0 or 1
    are compared elsewhere.
    """
    parents = np.arange(len(values))
    roots = parents.copy()
    alive = np.arange(len(values))
    sizes = np.diff(np.append(np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])), len(values)))
    size_of = np.repeat(sizes, sizes)
    step = 1
    while len(alive := alive[size_of[alive] > step]) > 1:
        own, until = values[alive], step * 2 + 62
        planes = bit_planes(own)
        keys, kinds = buckets[alive], sides[alive]
        while step < min(until, len(alive)):
            pairs = (keys[step:] == keys[:-step]) & ((kinds[step:] != kinds[:-step]) | (kinds[step:] == 2)) & (roots[alive[step:]] != roots[alive[:-step]])
            if pairs.any():
                wanted = np.zeros(planes.shape[1] * 8, np.uint8)
                packed = np.packbits(pairs, bitorder="little")
                wanted[: len(packed)] = packed
                hits = np.flatnonzero(lanes(near(planes, shifted(planes, step), wanted.view(np.uint64), max_bits), len(pairs)))
                for i, j in zip(alive[hits].tolist(), alive[hits + step].tolist()):
                    parents[find(parents, max(i, j))] = find(parents, min(i, j))
                if len(hits):
                    while (up := parents[parents]).tobytes() != parents.tobytes():
                        parents = up
                    roots = parents.copy()
            step += 1
        if step >= len(alive):
            break
    return roots


def linked(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links from rows (bucket, side, fingerprint) sorted by bucket; buckets are kept whole between batches."""

    def links(rows: np.ndarray) -> pa.RecordBatch:
        roots = bucket_links(rows[2].view(np.uint64), rows[0], rows[1], max_bits)
        own = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.RecordBatch.from_arrays([pa.array(rows[2][own]), pa.array(rows[2][roots[own]])], ["a", "b"])

    held = np.zeros((3, 0), np.int64)
    for batch in batches:
        held = np.concatenate([held, np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])], axis=1)
        cut = int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0
        if cut:
            yield links(held[:, :cut].copy())
            held = held[:, cut:].copy()
    yield links(held)


def slice_keys(value: Column, max_bits: int) -> Column:
    """One key for every choice of slices that must agree: its number and their bits."""
    count = max_bits + AGREEING_SLICES
    cuts = [64 * i // count for i in range(count + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(count), AGREEING_SLICES)):
        mask = sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in chosen)
        keys.append(F.xxhash64(F.lit(number), value.bitwiseAND(F.lit(mask - (mask >> 63 << 64)).cast("long"))))
    return F.array(*keys)


def near_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits of each other.

    A bucket gives fewer links than it has fingerprints.  No bucket is cut short: large ones are spread over
    tasks by pairs of blocks.
    """
    keyed = values.select(F.explode(slice_keys(F.col("value"), max_bits)).alias("key"), "value")
    sizes = keyed.groupBy("key").count().filter("count > 1")
    held = keyed.join(sizes, "key").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    block = F.pmod(F.xxhash64("value", F.lit(1)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = held.withColumn("block", block).withColumn("other", other)
    low, high = F.least("block", "other"), F.greatest("block", "other")
    side = F.when(low == high, 2).when(F.col("block") == low, 0).otherwise(1)
    tasks = spread.select(F.xxhash64("key", low, high).alias("bucket"), side.cast("long").alias("side"), "value")
    sorted_tasks = tasks.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_tasks.mapInArrow(partial(linked, max_bits=max_bits), "a long, b long").distinct()


def classes(docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """One row per input row: id, text_key (a hash of the text), fingerprint, and the id that names its component."""
    spark = docs.sparkSession
    bound_batches(spark)
    found = docs.select(F.col(doc_id).alias("id"), text_key(F.col(text)).alias("text_key"), simhash(F.col(text), shingle_words).alias("fingerprint"))
    rows = write_and_reload(spark, found, "fingerprints")
    values = write_and_reload(spark, rows.groupBy(F.col("fingerprint").alias("value")).agg(F.min("id").alias("id")), "distinct_fingerprints")
    groups = component_ids(spark, near_links(values.select("value"), max_bits))
    named = values.join(groups, values["value"] == groups["node"], "left").select("value", "id", F.coalesce("component", "value").alias("component"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    known = named.join(smallest, "component").select(F.col("value").alias("fingerprint"), "component", "component_id")
    return rows.join(known, "fingerprint")


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per input row: id, fingerprint (long) and component_id.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; a component is what links
    connect, named by its smallest id.  NULL and empty texts share fingerprint 0.  Rows without an id are in
    components too; one where no row has an id has none.
    """
    return classes(docs, doc_id, text, shingle_words, max_bits).select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without all but one of each component: the one with the smallest id stays (NULL last)."""
    key = F.struct(F.col("id").isNull().alias("last"), "id", "text_key")
    found = write_and_reload(docs.sparkSession, classes(docs, doc_id, text, shingle_words, max_bits).select("component", key.alias("key")), "near_classes")
    alike = found.groupBy("component", "key").agg(F.count("*").alias("copies"))
    stays = alike.groupBy("component").agg(F.min(F.struct("key", "copies")).alias("stays")).select("component", "stays.*")
    # Texts are many and large, those to leave out are few and only named: they are sent to the texts while that is small.
    whole = broadcast_small(alike.join(stays.filter("copies = 1"), ["component", "key"], "left_anti").select("key").distinct(), MAX_SENT)
    repeated = broadcast_small(stays.filter("copies > 1").select("key"), MAX_SENT)
    own = F.struct(F.col(f"doc.{doc_id}").isNull().alias("last"), F.col(f"doc.{doc_id}").alias("id"), text_key(F.col(f"doc.{text}")).alias("text_key"))
    keyed = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc")).withColumn("key", own)
    once = keyed.join(whole, "key", "left_anti")
    return once.unionByName(keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select("doc.*")
