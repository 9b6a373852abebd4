"""The passage classifier: gradients against differences, and accuracy on documents that it has not seen."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from terrasol.llm import passages
from tests.llm.conftest import ODD_TEXTS, documents


def test_gradients_match_differences():
    draw = np.random.default_rng(1)
    size, encoded, gate = passages.FEATURES, passages.ENCODED, passages.GATE
    shapes = [(size, encoded), (encoded,), (encoded, gate), (encoded, gate), (gate,), (encoded,), (1,)]
    model = passages.Model(np.zeros(size), np.ones(size), *[draw.normal(0, 0.3, shape) for shape in shapes])
    bags, starts, labels = draw.normal(0, 1, (9, size)), np.array([0, 1, 5]), np.array([1.0, 0.0, 1.0])

    def loss():
        scores = passages.forward(model, bags, starts)[0]
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for weights, gradient in zip(model[2:], passages.gradients(model, bags, starts, labels)):
        assert weights.shape == gradient.shape
        at = tuple(draw.integers(0, n) for n in weights.shape)
        weights[at] += 1e-5
        above = loss()
        weights[at] -= 2e-5
        below = loss()
        weights[at] += 1e-5
        assert abs((above - below) / 2e-5 - gradient[at]) < 1e-6


def test_held_out_accuracy_with_one_telling_passage(spark):
    """Made-up documents are bad if one of their passages shouts; the other passages are alike."""
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 8)))
    texts, labels = [], []
    for i in range(600):
        parts = [[word() for _ in range(100)] for _ in range(draw.randrange(1, 6))]
        labels.append(i % 3 > 0)
        if not labels[-1]:
            at = draw.randrange(len(parts))
            parts[at] = [w.upper() + "!!" for w in parts[at]]
        texts.append(" ".join(w for part in parts for w in part))
    docs = documents(spark, texts)
    known = spark.createDataFrame([(i, int(label)) for i, label in enumerate(labels) if i < 400] + [(None, 1), (1, None)], "doc_id long, quality int")
    model = passages.train(docs, known)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", passages.quality_score(model, F.col("text")).alias("score")).collect()}
    assert np.mean([(scores[i] > 0.5) == labels[i] for i in range(400, 600)]) > 0.95


def test_training_text_with_an_endless_word(spark):
    """A made-up text holds one word of a million bytes, as an embedded file would be."""
    docs = documents(spark, ["some words", "A" * 1_000_000, "more words here"])
    model = passages.train(docs, spark.createDataFrame([(0, 1), (1, 1), (2, 1)], "doc_id long, quality int"))
    assert all(np.isfinite(weights).all() for weights in model)
    scores = [r[0] for r in docs.select(passages.quality_score(model, F.col("text"))).collect()]
    assert all(0 <= score <= 1 for score in scores)


def test_odd_texts_and_missing_labels(spark, odd_documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = passages.train(odd_documents, none)
    scores = [r[0] for r in odd_documents.select(passages.quality_score(model, F.col("text"))).collect()]
    assert len(scores) == len(ODD_TEXTS)
    assert all(0 <= score <= 1 for score in scores)
    assert odd_documents.limit(0).select(passages.quality_score(model, F.col("text"))).count() == 0
