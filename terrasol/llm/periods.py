"""Stretches of a text that repeat with a fixed period, found by block convolution.

A run is a longest stretch of words in which words a period apart are the same.  Texts are cut into blocks at
dyadic scales: 8 words for periods up to 15, and then B words for periods from B to 2B - 1.  A run of three periods
contains a whole block together with its next occurrence.  The squared differences between a block and all places
in the window behind it are summed by one convolution, with a number-theoretic transform in whole numbers; where
they vanish, the distance is the seed of a run, which is then extended word by word in both directions.

Most blocks need no convolution: those with a word that doesn't recur within the window, and those inside a run
with a shorter period.  (Two periods that share a stretch as long as both together have a common divisor as
period there, so such a block cannot belong to another run of this scale.)

The texts of a batch are searched together, with a different mark after each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasol.llm.batches import bound_batches

SMALLEST_BLOCK = 8
MIN_WORDS = 24
MIN_REPEATS = 3
# The transform works modulo this prime, 15 * 2^27 + 1, which has roots of unity for all sizes up to 2^27.
PRIME = 15 * 2**27 + 1
GENERATOR = 31
# Words that are transformed at a time, longer windows alone.
TRANSFORMED = 1 << 20
NEVER = np.iinfo(np.int64).max


class Run(NamedTuple):
    start: int
    length: int
    period: int


@lru_cache(maxsize=64)
def root_powers(size: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of this order, half a turn."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    step = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.int64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * pow(step, len(powers), PRIME) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    size = half = rows.shape[1]
    while half > 1:
        half //= 2
        first, second = np.moveaxis(rows.reshape(len(rows), size // half // 2, 2, half), 2, 0)
        rows = np.stack([(first + second) % PRIME, (first - second) * root_powers(2 * half, False) % PRIME], axis=2).reshape(-1, size)
    return rows


def transform_back(rows: np.ndarray) -> np.ndarray:
    """Rows from their transforms."""
    size, half = rows.shape[1], 1
    while half < size:
        first, second = np.moveaxis(rows.reshape(len(rows), size // half // 2, 2, half), 2, 0)
        second = second * root_powers(2 * half, True) % PRIME
        rows = np.stack([(first + second) % PRIME, (first - second) % PRIME], axis=2).reshape(-1, size)
        half *= 2
    return rows * pow(size, -1, PRIME) % PRIME


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each block and each place of it in its window, the sum of squared differences modulo the prime.

    Where a block occurs, the sum is 0.
    """
    width, size = blocks.shape[1], windows.shape[1]
    turned = np.zeros_like(windows)
    turned[:, -np.arange(width)] = blocks
    products = transform_back(transform(windows) * transform(turned) % PRIME)[:, : size - width + 1]
    squares = np.cumsum(np.pad(windows * windows % PRIME, ((0, 0), (1, 0))), axis=1)
    in_window = squares[:, width:] - squares[:, : size - width + 1]
    return ((blocks * blocks % PRIME).sum(axis=1)[:, None] + in_window - 2 * products) % PRIME


def next_distances(words: np.ndarray) -> np.ndarray:
    """How far behind each word the same word comes next."""
    order = np.argsort(words, kind="stable")
    distances = np.full(len(words), NEVER)
    again = words[order[1:]] == words[order[:-1]]
    distances[order[:-1][again]] = np.diff(order)[again]
    return distances


def agreeing(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words in a row from ``at`` on, backwards if ``step`` is -1, equal those ``distance`` behind them."""
    found, size = 0, 64
    while True:
        low = at + found if step > 0 else max(0, at - found - size + 1)
        high = min(at + found + size, len(words) - distance) if step > 0 else at - found + 1
        if low >= high:
            return found
        same = (words[low:high] == words[low + distance : high + distance])[::step]
        if not same.all():
            return found + int(same.argmin())
        found += high - low
        size *= 2


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """All runs of so many words and periods at least in a row of numbered words (numbers from 0 to 2^30), by scale.

    Blocks of 8 words find all runs of 24 words or more with three periods or more; smaller bounds are refused.
    """
    if min_words < MIN_WORDS or min_repeats < MIN_REPEATS:
        raise ValueError(f"runs have {MIN_WORDS} words and {MIN_REPEATS} periods at least")
    distances = next_distances(words)
    runs: dict[tuple[int, int], Run] = {}
    # End and period of the run that reaches farthest from each word on.
    reach, reach_period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    block = SMALLEST_BLOCK
    while min_repeats * block <= len(words) or block == SMALLEST_BLOCK:
        nearest = 1 if block == SMALLEST_BLOCK else block
        farthest = 2 * block - 1
        whole = len(words) // block * block
        starts = np.flatnonzero((distances[:whole] <= farthest).reshape(-1, block).all(axis=1)) * block
        starts = starts[reach[starts] < starts + 3 * block]
        size = 1 << (block + farthest - nearest - 1).bit_length()
        for part in np.array_split(starts, -(-len(starts) * size // TRANSFORMED)) if len(starts) else []:
            places = part[:, None] + nearest + np.arange(size)
            windows = np.where(places < len(words), words[np.minimum(places, len(words) - 1)], PRIME - 1)
            sums = squared_differences(words[part[:, None] + np.arange(block)], windows)
            at, shift = np.nonzero(sums[:, : farthest - nearest + 1] == 0)
            seeds = np.stack([shift + nearest, part[at]], axis=1)[np.lexsort([part[at], shift])]
            # Neighbouring blocks with the same distance belong to one run.
            follows = (seeds[1:, 0] == seeds[:-1, 0]) & (seeds[1:, 1] == seeds[:-1, 1] + block)
            for distance, start in seeds[np.append(True, ~follows)[: len(seeds)]].tolist():
                if reach[start] >= start + block + distance and distance % reach_period[start] == 0:
                    continue
                before = agreeing(words, start - 1, distance, -1)
                length = before + agreeing(words, start, distance, 1) + distance
                run = Run(start - before, length, distance)
                end = run.start + length
                if length < max(min_words, min_repeats * distance) or (run.start, end) in runs:
                    continue
                runs[run.start, end] = run
                farther = np.arange(run.start, end)[reach[run.start : end] < end]
                reach[farther], reach_period[farther] = end, distance
        block *= 2
    return list(runs.values())


def batch_runs(texts: list[list[bytes]], min_words: int, min_repeats: int) -> list[list[Run]]:
    """Runs of each text, given as its words, by start and period."""
    numbered = pa.array([word for words in texts for word in (*words, None)], pa.large_binary()).dictionary_encode().indices
    marks = np.cumsum([len(words) + 1 for words in texts]) - 1
    row = numbered.fill_null(0).to_numpy().astype(np.int64)
    row[marks] = len(row) + np.arange(len(texts))
    found: list[list[Run]] = [[] for _ in texts]
    for run in sorted(find_runs(row, min_words, min_repeats), key=lambda run: (run.start, run.period)):
        text = int(np.searchsorted(marks, run.start))
        found[text].append(run._replace(start=run.start - (int(marks[text - 1]) + 1 if text else 0)))
    return found


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that aren't in a run after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[at] for at in np.flatnonzero(kept)]


RUNS = "array<struct<start: long, length: long, period: long>>"


def collapse_runs(docs: DataFrame, text: str = "text", into: str = "periodic", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Add a struct of ``runs`` (start, length and period in words, by start and period) and ``collapsed``.

    ``collapsed`` is the text with only the first period of each run, its words joined by single spaces.  Words are
    separated by ASCII white space.  NULL and empty texts have no runs and collapse to an empty text.  A column named
    like the new one is replaced.
    """
    bound_batches(docs.sparkSession)

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))
        for values in batches:
            texts = [(value.as_py() or b"").split() for value in values.cast(pa.binary())]
            runs = batch_runs(texts, min_words, min_repeats)
            left = [b" ".join(without_repeats(words, found)).decode() for words, found in zip(texts, runs)]
            yield pa.StructArray.from_arrays([pa.array([[run._asdict() for run in found] for found in runs], kind), pa.array(left, pa.string())], ["runs", "collapsed"])

    return docs.withColumn(into, collapse(F.col(text)))


def strongest_run(runs: str):
    """The run with the most periods of an array of runs, the earliest and then the shortest period of equals; NULL without runs."""

    def order(a, b):
        more = b["length"] * a["period"] - a["length"] * b["period"]
        by = F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(by.cast("double")).cast("int")

    return F.get(F.array_sort(F.col(runs), order), F.lit(0))
