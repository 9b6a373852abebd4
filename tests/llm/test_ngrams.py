"""Elias-Fano sequences against plain arrays; scores against counts in Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrasol.llm import ngrams
from terrasol.llm.eliasfano import EliasFano
from tests.llm.conftest import ODD_TEXTS, documents


@pytest.mark.parametrize("top", [1, 5, 1000, 1 << 40, (1 << 64) - 1])
@pytest.mark.parametrize("size", [1, 2, 700])
def test_elias_fano_matches_array(top, size):
    draw = np.random.default_rng(size)
    values = np.sort(draw.integers(0, top, size, dtype=np.uint64, endpoint=True))
    sequence = EliasFano(values)
    assert (sequence.get(np.arange(size)) == values).all()
    wanted = np.concatenate([values, draw.integers(0, top, 500, dtype=np.uint64, endpoint=True), np.array([0, top], np.uint64)])
    assert (sequence.search(wanted) == np.searchsorted(values, wanted)).all()


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*lower.encode().split(), None]


@pytest.mark.parametrize("shard_tokens,common_share", [(2_000_000, 1 / 2000), (300, 1 / 20), (300, 2.1)])
def test_scores_match_plain_counts(spark, shard_tokens, common_share):
    draw = random.Random(11)
    words = [f"W{i}" for i in range(300)]
    texts = [*ODD_TEXTS] + [" ".join(words[min(299, int(draw.expovariate(0.05)))] for _ in range(draw.randrange(90))) for _ in range(120)]
    docs = documents(spark, texts).repartition(5)
    found = {r.id: r for r in ngrams.score_texts(docs, F.col("doc_id") % 4 != 1, common_share=common_share, shard_tokens=shard_tokens).collect()}
    assert len(found) == len(texts)
    single, pairs = Counter(), Counter()
    for i, text in enumerate(texts):
        if i % 4 != 1:
            own = tokens(text)
            single.update(own)
            pairs.update(zip([None, *own], own))
    total, kinds = single.total(), len(single)
    shared = {w for w, n in single.items() if n >= common_share / 2 * total}
    chance_of = {w: (single[w] + 0.5) / (total + 0.5 * (kinds + 1)) for w in shared}
    other = (1 - sum(chance_of.values())) / (kinds - len(shared) + 1)
    for i, text in enumerate(texts):
        own, row = tokens(text), found[i]
        base = sum(math.log10((single[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(single[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        score = sum(math.log10((pairs[v, w] + 2 * chance_of.get(w, other)) / (single[v] + 2)) for v, w in zip([None, *own], own))
        # Rounding takes up to half a step for each token.
        assert row.score == pytest.approx(score, abs=len(own) * 0.51 / ngrams.LOG_STEPS)


def test_model_prefers_word_order_it_has_seen(spark):
    draw = random.Random(12)
    follow = {f"w{i}": [f"w{draw.randrange(200)}" for _ in range(3)] for i in range(200)}

    def chain():
        word, out = "w0", []
        for _ in range(60):
            word = draw.choice(follow[word])
            out.append(word)
        return out

    texts = [chain() for _ in range(400)]
    test = [chain() for _ in range(30)]
    shuffled = [draw.sample(text, len(text)) for text in test]
    docs = documents(spark, [" ".join(text) for text in texts + test + shuffled])
    scores = {r.id: r.score for r in ngrams.score_texts(docs, F.col("doc_id") < 400).collect()}
    assert all(scores[400 + i] > scores[430 + i] + 10 for i in range(30))


def test_empty_table_and_no_training_rows(odd_documents):
    assert ngrams.score_texts(odd_documents.limit(0), F.lit(True)).count() == 0
    assert ngrams.score_texts(odd_documents, F.lit(False)).count() == odd_documents.count()
