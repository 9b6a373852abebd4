"""Mixing sources to target weights by balanced sampling (the cube method).

A source that shall yield r times its size takes every document floor(r) times, and each once more with
the probability that is left.  These probabilities are not drawn one by one: of any three undecided
documents, the probabilities can move along a direction that keeps both the expected words and the expected
number of documents, until one of them is 0 or 1.  Cells of a source do so side by side and leave two
undecided documents each; those meet in fewer cells, until two are left for a source.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrasol.llm.batches import bound_batches
from terrasol.operators.dims import broadcast_small
from terrasol.plans.common import write_and_reload

# Documents that one cell decides on.
CELL = 2000
DECIDED = 1e-9
# Names of documents that are sent to every task instead of shuffling the texts; more are joined by a shuffle.
MAX_SENT = 500_000


def word_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([len((text.as_py() or b"").split()) for text in texts.cast(pa.binary())], pa.int64())


def move(units: list[tuple[int, int]], chances: list[float], trio: list[int], draw: random.Random) -> None:
    """Change the chances of three units (documents, words) so that one is decided and both sums stay."""
    (n1, w1), (n2, w2), (n3, w3) = (units[i] for i in trio)
    way = (n2 * w3 - n3 * w2, n3 * w1 - n1 * w3, n1 * w2 - n2 * w1)
    if way == (0, 0, 0):
        way = (n2, -n1, 0)
    own = [chances[i] for i in trio]
    ahead = min(((1 - p) / d if d > 0 else -p / d) for p, d in zip(own, way) if d)
    back = min((p / d if d > 0 else (p - 1) / d) for p, d in zip(own, way) if d)
    step = ahead if draw.random() * (ahead + back) < back else -back
    for i, p, d in zip(trio, own, way):
        p += step * d
        chances[i] = 0.0 if p < DECIDED else 1.0 if p > 1 - DECIDED else p


def land(units: list[tuple[int, int]], chances: list[float], left: list[int]) -> None:
    """Decide on the last units so that the words come nearest to what their chances promise."""
    promised = sum(units[i][1] * chances[i] for i in left)
    options = [[bits >> k & 1 for k in range(len(left))] for bits in range(1 << len(left))]
    best = min(options, key=lambda taken: abs(promised - sum(units[i][1] * t for i, t in zip(left, taken))))
    for i, taken in zip(left, best):
        chances[i] = float(taken)


def decide(units: list[tuple[int, int]], chances: list[float], seed: str, last: bool) -> None:
    draw, trio = random.Random(seed), []
    for i, chance in enumerate(chances):
        if 0 < chance < 1:
            trio.append(i)
            if len(trio) == 3:
                move(units, chances, trio, draw)
                trio = [k for k in trio if 0 < chances[k] < 1]
    if last and trio:
        land(units, chances, trio)


def decide_cells(batches: Iterator[pa.RecordBatch], seed: int, last: bool) -> Iterator[pa.RecordBatch]:
    """New chances for rows sorted by source and cell."""

    def decided(table: pa.Table) -> list[pa.RecordBatch]:
        sources, cells = table["source"].to_pylist(), table["cell"].to_pylist()
        copies, sizes, chances = (table[name].to_pylist() for name in ("copies", "size", "chance"))
        units, start = [(n, n * size) for n, size in zip(copies, sizes)], 0
        for end in range(1, len(units) + 1):
            if end == len(units) or (sources[end], cells[end]) != (sources[start], cells[start]):
                own = chances[start:end]
                decide(units[start:end], own, f"{seed}:{sources[start]}:{cells[start]}", last)
                chances[start:end], start = own, end
        at = table.schema.get_field_index("chance")
        return table.set_column(at, table.schema.field(at), pa.array(chances, pa.float64())).to_batches()

    held = None
    for batch in batches:
        held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held is not None else pa.Table.from_batches([batch])
        if not held.num_rows:
            continue
        sources, cells = held["source"].to_pylist(), held["cell"].to_pylist()
        cut = held.num_rows - 1
        while cut and (sources[cut - 1], cells[cut - 1]) == (sources[-1], cells[-1]):
            cut -= 1
        yield from decided(held.slice(0, cut))
        held = held.slice(cut)
    if held is not None:
        yield from decided(held)


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add a target to each source: a share of all sizes by weight, at most ``max_repeats`` times its own size.

    What exceeds the limit goes to the other sources by weight, until none is above.  Sources without a
    weight get nothing.  Works on one row per source.
    """
    known = sizes.join(weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    known = known.withColumns({"weight": F.coalesce("weight", F.lit(0)).cast("double"), "limit": F.col("source_size") * float(max_repeats)})
    everything, upto = Window.partitionBy(), Window.orderBy(F.col("limit") / F.col("weight"), "source")
    wanted = F.sum("source_size").over(everything) * share
    weighted = known.filter("weight > 0").withColumns(
        {"wanted": wanted, "left": F.sum("weight").over(everything) - F.sum("weight").over(upto), "used": F.sum("limit").over(upto)}
    )
    # A source reaches its limit if all others, raised to the same level, still take less than is wanted.
    full = F.col("used") + F.col("limit") / F.col("weight") * F.greatest("left", F.lit(0.0)) <= F.col("wanted")
    found = weighted.withColumn("full", full)
    free_words = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    free_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", F.col("weight") * free_words / free_weight))
    return found.withColumn("target", target).select("source", "source_size", "target")


def mixed_units(docs: DataFrame, weights: DataFrame, doc_id: str, source: str, text: str, share: float, max_repeats: int, seed: int) -> DataFrame:
    """One row for all rows with the same id, source and size: their number (copies) and how often the mix takes each (times)."""
    spark = docs.sparkSession
    bound_batches(spark)
    sizes = docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), F.arrow_udf(word_counts, "bigint")(F.col(text)).alias("size"))
    units = write_and_reload(spark, sizes.groupBy("id", "source", "size").agg(F.count("*").alias("copies")), "mix_units")
    by_source = units.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"), F.count("*").alias("units"))
    targets = source_targets(by_source.select("source", "source_size"), weights, share, max_repeats)
    sources = by_source.join(targets.select(F.col("source").alias("_source"), "target"), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    sources = write_and_reload(spark, sources.withColumn("target", F.coalesce("target", F.lit(0.0))), "mix_sources")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(0.0)
    rate = F.when(F.abs(rate - F.round(rate)) < DECIDED, F.round(rate)).otherwise(rate)
    joined = units.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    state = joined.withColumn("whole", F.floor(rate)).withColumn("chance", rate - F.col("whole"))
    cells = -(-(sources.agg(F.max("units")).first()[0] or 1) // CELL)
    place = F.xxhash64("id", "size", F.lit(seed))
    done = []
    while True:
        # A source has as many cells as it needs; in each round all its undecided units meet in fewer of them.
        own = F.greatest(F.lit(1), F.ceil(F.col("units") / CELL))
        celled = state.withColumn("cell", F.pmod(place, own).cast("long")).repartition("source", "cell").sortWithinPartitions("source", "cell", place, "id", "size")
        schema, last = celled.schema, cells == 1
        moved = celled.mapInArrow(lambda batches, last=last: decide_cells(batches, seed, last), schema)
        state = write_and_reload(spark, moved.drop("cell"), "mix_round")
        done.append(state.filter("chance in (0, 1)"))
        if last:
            break
        state = state.filter("chance not in (0, 1)").withColumn("units", F.ceil(F.col("units") / CELL) * 2)
        cells = -(-2 * cells // CELL)
    taken = done[0]
    for more in done[1:]:
        taken = taken.unionByName(more)
    return taken.select("id", "source", "size", "copies", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("times"))


def mix_report(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", share: float = 1.0, max_repeats: int = 3, seed: int = 1) -> DataFrame:
    """One row per input row: id, source, size in words, source_size, target of the source, and times the mix takes the row.

    ``weights`` has a row (source, weight) for each source that takes part; NULL is a source as any other.
    The words taken of a source come within about one document of its target.  The same rows give the same mix.
    """
    units = mixed_units(docs, weights, doc_id, source, text, share, max_repeats, seed)
    return units.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copies", "copy")


def mix_sources(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", share: float = 1.0, max_repeats: int = 3, seed: int = 1) -> DataFrame:
    """The rows of the mix, with the columns of ``docs``: each as many times as the mix takes it."""
    taken = mixed_units(docs, weights, doc_id, source, text, share, max_repeats, seed).filter("times > 0").select("id", F.col("source").alias("of"), "size", "times")
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    keyed = docs.select(row.alias("doc"), F.arrow_udf(word_counts, "bigint")(F.col(text)).alias("words"))
    same = F.col(f"doc.{doc_id}").eqNullSafe(F.col("id")) & F.col(f"doc.{source}").eqNullSafe(F.col("of")) & (F.col("words") == F.col("size"))
    return keyed.join(broadcast_small(taken, MAX_SENT), same).withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def repeating_weights(docs: DataFrame, pattern: list[float], source: str = "source") -> DataFrame:
    """Weights for all sources in the order of their names, NULL last, by repeating a pattern."""
    names = docs.select(F.col(source).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return names.withColumn("weight", F.array(*map(F.lit, pattern))[place % len(pattern)])
