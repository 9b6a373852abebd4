"""Source targets compared with step-by-step resharing; the mix held against its targets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from terrasol.llm import mixing
from tests.llm.conftest import documents


def reshared(sizes, weights, max_repeats=3):
    targets, rest, open_sources = {}, float(sum(sizes.values())), set(sizes)
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if rest * weights[s] / total > max_repeats * sizes[s]}
        if not over:
            return targets | {s: rest * weights[s] / total for s in open_sources}
        targets |= {s: float(max_repeats * sizes[s]) for s in over}
        rest -= sum(max_repeats * sizes[s] for s in over)
        open_sources -= over
    return targets


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(9)
    sources = [draw.choice(["a", "a", "a", "a", "a", "b", "c", "d", "é", None]) for _ in range(1500)]
    texts = [" ".join(["w"] * draw.choice([0, 1, 5, 40, 200, draw.randrange(900)])) for _ in sources]
    ids = [None if i % 50 == 3 else i % 1400 for i in range(1500)]
    return documents(spark, texts, ids, sources).repartition(4).cache()


def test_mix_meets_targets(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "CELL", 50)  # several rounds on few rows
    rows = mixing.mix_report(corpus, mixing.repeating_weights(corpus, [5, 2, 1])).collect()
    assert len(rows) == 1500
    sizes, taken, counted = Counter(), Counter(), defaultdict(set)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.times
        counted[r.source].add((r.source_size, r.target))
        assert 0 <= r.times <= 3
    weights = dict(zip(["a", "b", "c", "d", "é", None], [5, 2, 1, 5, 2, 1]))
    targets = reshared(sizes, weights)
    for source, size in sizes.items():
        ((source_size, target),) = counted[source]
        assert source_size == size
        assert target == pytest.approx(targets[source])
        assert abs(taken[source] - target) <= 900


def test_reruns_agree_and_rows_repeat(corpus):
    weights = mixing.repeating_weights(corpus, [5, 2, 1])
    first = Counter((r.id, r.source, r.size, r.times) for r in mixing.mix_report(corpus, weights).collect())
    assert first == Counter((r.id, r.source, r.size, r.times) for r in mixing.mix_report(corpus.repartition(7), weights).collect())
    mixed = mixing.mix_sources(corpus, weights)
    assert mixed.columns == corpus.columns
    expected = Counter()
    for (doc_id, source, size, times), n in first.items():
        expected[doc_id, source, size] += times * n
    assert Counter((r.doc_id, r.source, len((r.text or "").split())) for r in mixed.collect()) == +expected


def test_odd_rows_and_empty_table(odd_documents):
    weights = mixing.repeating_weights(odd_documents, [5, 2, 1])
    assert mixing.mix_report(odd_documents, weights).count() == odd_documents.count()
    assert mixing.mix_report(odd_documents.limit(0), weights).count() == 0
    assert mixing.mix_sources(odd_documents.limit(0), weights.limit(0)).count() == 0
