"""A quality classifier for whole texts that learns from document labels which passages matter.

Multiple-instance learning with gated attention: every passage of a text is encoded, a gate gives each
passage a weight, and the weighted sum of the encodings is scored.  Labels are known for documents only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasol.llm.batches import bound_batches
from terrasol.llm.words import in_repeated_window, word_hashes

PASSAGE_WORDS = 100
# Bytes of a passage, as shares, and six measures of its words.
FEATURES = 256 + 6
ENCODED = 24
GATE = 12
# The model is fitted in one place, on so many labelled documents at most; which ones follows from a hash of their ids.
TRAINING_DOCUMENTS = 8000
EPOCHS = 30
BATCH = 128


def passage_features(text: bytes) -> np.ndarray:
    """One row of FEATURES numbers per passage of PASSAGE_WORDS words; a text without words is one empty passage."""
    words = text.split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    joined = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.arange(0, len(words), PASSAGE_WORDS)
    counts = np.diff(np.append(starts, len(words)))
    sizes = np.add.reduceat(lengths, starts)
    of_byte = np.repeat(np.arange(len(starts)) << 8, sizes)
    shares = np.bincount(of_byte + joined, minlength=len(starts) << 8).reshape(-1, 256) / sizes[:, None]
    hashes = word_hashes(words)
    seen = np.ones(len(words), bool)
    seen[np.unique(hashes, return_index=True)[1]] = False
    stutter = np.append(False, hashes[1:] == hashes[:-1])
    share = [np.add.reduceat(flags.astype(np.int64), starts) / counts for flags in (in_repeated_window(hashes, 5), in_repeated_window(hashes, 2), seen, stutter)]
    # As a logarithm, the length of words stays in the range of 16-bit floats, and one endless word doesn't drown the others.
    measures = np.stack([np.log1p(counts), np.log(sizes / counts), *share], axis=1)
    return np.concatenate([np.sqrt(shares), measures], axis=1).astype(np.float32)


class Model(NamedTuple):
    """Weights of the encoder, of both halves of the gate, and of the score."""

    mean: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    encode_bias: np.ndarray
    gate_value: np.ndarray
    gate_open: np.ndarray
    attend: np.ndarray
    score: np.ndarray
    score_bias: np.ndarray


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(model: Model, passages: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Scores of documents whose passages begin at ``starts``, and what led to them."""
    lengths = np.diff(np.append(starts, len(passages)))
    inputs = np.clip((passages - model.mean) * model.scale, -8, 8)
    encoded = np.tanh(inputs @ model.encode + model.encode_bias)
    value, opened = np.tanh(encoded @ model.gate_value), sigmoid(encoded @ model.gate_open)
    strength = (value * opened) @ model.attend
    grown = np.exp(strength - np.repeat(np.maximum.reduceat(strength, starts), lengths))
    weights = grown / np.repeat(np.add.reduceat(grown, starts), lengths)
    pooled = np.add.reduceat(encoded * weights[:, None], starts)
    return sigmoid(pooled @ model.score + model.score_bias), pooled, weights, value, opened, encoded, inputs


def gradients(model: Model, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Of the mean logistic loss, by the trained weights in their order."""
    scores, pooled, weights, value, opened, encoded, inputs = forward(model, passages, starts)
    lengths = np.diff(np.append(starts, len(passages)))
    error = (scores - labels) / len(labels)
    to_pooled = np.repeat(error[:, None] * model.score, lengths, axis=0)
    to_weight = (encoded * to_pooled).sum(axis=1)
    to_strength = weights * (to_weight - np.repeat(np.add.reduceat(weights * to_weight, starts), lengths))
    to_gate = to_strength[:, None] * model.attend
    to_value, to_open = to_gate * opened * (1 - value**2), to_gate * value * opened * (1 - opened)
    to_encoded = weights[:, None] * to_pooled + to_value @ model.gate_value.T + to_open @ model.gate_open.T
    to_encoded *= 1 - encoded**2
    return [
        inputs.T @ to_encoded, to_encoded.sum(axis=0), encoded.T @ to_value, encoded.T @ to_open,
        (value * opened).T @ to_strength, pooled.T @ error, error.sum(keepdims=True),
    ]


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> Model:
    """Adam on mini-batches of documents; with labels of one kind only, every score is the share of label 1."""
    draw = np.random.default_rng(seed)
    everything = np.concatenate(bags) if bags else np.zeros((1, FEATURES), np.float32)
    sizes = [(FEATURES, ENCODED), (ENCODED,), (ENCODED, GATE), (ENCODED, GATE), (GATE,), (ENCODED,), (1,)]
    weights = [draw.normal(0, 1 / np.sqrt(size[0]), size) if len(size) > 1 else np.zeros(size) for size in sizes]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights[-1][:] = np.log(share / (1 - share))
    scale = 1 / (everything.std(axis=0) + 1e-2)
    model = Model(everything.mean(axis=0), scale, *weights)
    if len(set(labels.tolist())) < 2:
        return model
    weights[5] += draw.normal(0, 0.1, ENCODED)
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(max(EPOCHS, 600 * BATCH // len(bags))):
        order = draw.permutation(len(bags))
        for at in range(0, len(order), BATCH):
            chosen = [bags[i] for i in order[at : at + BATCH]]
            starts = np.cumsum([0, *map(len, chosen[:-1])])
            step += 1
            for w, g, m, v in zip(weights, gradients(model, np.concatenate(chosen), starts, labels[order[at : at + BATCH]]), first, second):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def packed_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([passage_features(text.as_py() or b"").astype(np.float16).tobytes() for text in texts.cast(pa.binary())], pa.binary())


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", max_documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fit on labelled documents (0 or 1), on ``max_documents`` of them if there are more.

    Rows without a label, an id or a text are not used; an id that has both labels counts as 0.
    """
    bound_batches(docs.sparkSession)
    known = labels.filter(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg(F.min(label).cast("double").alias("_label"))
    chosen = known.filter("_id is not null").orderBy(F.xxhash64("_id"), "_id").limit(max_documents)
    found = docs.filter(F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(chosen, F.col("id") == F.col("_id"))
    rows = found.select("_id", "_label", F.arrow_udf(packed_features, "binary")("text").alias("passages")).dropDuplicates(["_id"]).toArrow().sort_by("_id")
    bags = [np.frombuffer(packed, np.float16).reshape(-1, FEATURES).astype(np.float32) for packed in rows["passages"].to_pylist()]
    return fit(bags, rows["_label"].to_numpy())


def quality_score(model: Model, text: Column) -> Column:
    """Probability of label 1 for each whole text; NULL counts as empty."""

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [forward(model, passage_features(value.as_py() or b""), np.zeros(1, np.int64))[0][0] for value in texts.cast(pa.binary())]
            yield pa.array(scores, pa.float64())

    return F.arrow_udf(scored, "double")(text)
