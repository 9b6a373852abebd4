"""Periodic runs compared with a search over all periods, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from terrasol.llm import periods, queries
from tests.llm.conftest import ODD_TEXTS, documents


def all_runs(words) -> list[tuple[int, int, int]]:
    """Every run of 24 words and three periods or more: start, length, smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def periodic_text(draw: random.Random) -> list[bytes]:
    words = []
    for _ in range(draw.randrange(5)):
        alphabet = draw.choice(["a", "ab", "abc", "abcdefghijklmnop"])
        pattern = draw.choices(alphabet, k=draw.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 50]))
        size = draw.randrange(250)
        words += (pattern * size)[:size] if draw.random() < 0.7 else draw.choices(alphabet, k=size // 4)
    return [word.encode() for word in words]


def test_runs_match_search_over_all_periods():
    draw = random.Random(5)
    for _ in range(150):
        texts = [periodic_text(draw) for _ in range(4)]
        assert [[tuple(run) for run in runs] for runs in periods.batch_runs(texts, 24, 3)] == [all_runs(words) for words in texts]


def test_convolution_finds_blocks():
    draw = np.random.default_rng(4)
    windows = draw.integers(0, 3, (50, 32))
    blocks = draw.integers(0, 3, (50, 5))
    sums = periods.squared_differences(blocks, windows)
    direct = [[((window[at : at + 5] - block) ** 2).sum() for at in range(28)] for block, window in zip(blocks, windows)]
    assert sums.tolist() == np.array(direct).tolist()


def test_long_periods():
    words = [str(number).encode() for number in range(30_000)] * 3
    assert periods.batch_runs([words, [b"a"] * 100_000], 24, 3) == [[(0, 90_000, 30_000)], [(0, 100_000, 1)]]


def test_smaller_runs_are_refused():
    with pytest.raises(ValueError):
        periods.find_runs(np.zeros(100, np.int64), min_words=10)


def test_digests_match_search_over_all_periods(spark):
    draw = random.Random(6)
    texts = [*ODD_TEXTS, *(b" ".join(periodic_text(draw)).decode() for _ in range(60))]
    rows = {row.doc_id: tuple(row)[1:] for row in queries.periodic_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = all_runs(words)
        start, length, period = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3)
        repeats = {at for first, size, step in runs for at in range(first + step, first + size)}
        digests = "".join(f"{a},{b},{c}\n" for a, b, c in runs).encode(), b" ".join(word for at, word in enumerate(words) if at not in repeats)
        exponent = 1000 * length // period if runs else None
        assert rows[doc_id] == (len(runs), start, length, period, exponent, *(hashlib.sha256(part).hexdigest() for part in digests))


def test_empty_table(spark):
    assert queries.periodic_runs(documents(spark, [])).count() == 0
