"""Scores of whole texts by a word-pair model that is learnt from some of them.

Every occurrence of a word and the one before it goes to a shard that its context chooses.  A shard builds a
trie of the pairs in its training texts and answers for all occurrences it has got, so that neither the
model nor a text has to be sent anywhere whole.  Contexts are a sorted Elias-Fano sequence; a second one
points to their successors; the successors of each context are stored relative to the last one before them;
probabilities are smoothed and rounded to one byte.

Words and pairs that make up more than a small share of all tokens would crowd a shard.  Their number is
bounded by that share, so their exact counts are sent to every task instead, which answers for them itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasol.llm.batches import bound_batches, joined
from terrasol.llm.eliasfano import EliasFano
from terrasol.plans.common import write_and_reload

# Stands before the first word of a text and after its last one.
EDGE = np.uint64(1)
# Every word or pair with this share of all tokens is counted apart; there are at most 2 / COMMON_SHARE of each.
COMMON_SHARE = 1 / 2000
# Successors below this number are common words, by their place; other words follow by their hash.
COMMON_CODES = 1 << 13
SMALLEST_HASHES = 4096
SHARD_TOKENS = 2_000_000
# Texts whose pairs are sorted and sent together.
SENT_DOCUMENTS = 2000
BATCH_DOCUMENTS = 60_000
# Weight of the single-word distribution, in occurrences of the context.
PRIOR = 2.0
# Steps per factor of ten in rounded probabilities.
LOG_STEPS = 20


class Common(NamedTuple):
    """Sorted keys of common words and pairs with their counts in the training texts, and totals."""

    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    tokens: int
    vocabulary: float

    def single(self) -> np.ndarray:
        """Probabilities of the common words and, last, of each other word."""
        all_tokens = self.tokens + 0.5 * (self.vocabulary + 1)
        common = (self.word_counts + 0.5) / all_tokens
        return np.append(common, (1 - common.sum()) / max(1.0, self.vocabulary - len(common) + 1))


def places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value in sorted keys; -1 where it is missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    mixed = (contexts ^ contexts >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + words
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def token_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts and words of all texts as hashes, and the number of tokens of each; the end of a text is a token."""
    hashed = [np.fromiter(map(xxhash.xxh3_64_intdigest, (text.as_py() or b"").lower().split()), np.uint64) for text in texts.cast(pa.binary())]
    counts = np.fromiter(map(len, hashed), np.int64, len(hashed)) + 1
    hashes = np.concatenate(hashed) if hashed else np.zeros(0, np.uint64)
    edges = np.cumsum(counts)
    contexts, words = np.full((2, int(edges[-1]) if len(edges) else 0), EDGE)
    inner = np.ones(len(contexts), bool)
    inner[edges - counts] = False
    contexts[inner] = hashes
    inner[:] = True
    inner[edges - 1] = False
    words[inner] = hashes
    return contexts, words, counts


def common_candidates(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    """Per batch: words (kind 0) and pairs (1) of half the share that counts as common, the smallest hashes (2), and the tokens (3)."""
    for batch in joined(batches, SENT_DOCUMENTS):
        contexts, words, _ = token_pairs(batch.column(0))
        kinds, keys, counts = [[3]], [[0]], [[len(words)]]
        for kind, all_keys in enumerate((words, pair_keys(contexts, words))):
            found, n = np.unique(all_keys, return_counts=True)
            often = n >= share / 2 * len(words)
            smallest = found[:SMALLEST_HASHES] if kind == 0 else found[:0]
            kinds += [np.full(often.sum(), kind), np.full(len(smallest), 2)]
            keys += [found[often].view(np.int64), smallest.view(np.int64)]
            counts += [n[often], np.ones(len(smallest), np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column).astype(np.int64)) for column in (kinds, keys, counts)], ["kind", "key", "n"])


def exact_counts(batches: Iterator[pa.RecordBatch], words: np.ndarray, pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(words) + len(pairs) + 2, np.int64)
    for batch in batches:
        before, after, _ = token_pairs(batch.column(0))
        totals[: len(words) + 1] += np.bincount(places(words, after) + 1, minlength=len(words) + 1)
        totals[len(words) + 1 :] += np.bincount(places(pairs, pair_keys(before, after)) + 1, minlength=len(pairs) + 1)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], ["at", "n"])


def common_counts(training: DataFrame, share: float = COMMON_SHARE) -> Common:
    """Exact counts of all common words and pairs of a table of texts; what is collected has a fixed bound."""
    found = training.mapInArrow(lambda batches: common_candidates(batches, share), "kind long, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))
    found = write_and_reload(training.sparkSession, found, "common_words")
    tokens = found.filter("kind = 3").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = found.filter(F.col("kind").isin(0, 1) & (F.col("n") >= share / 2 * tokens)).toArrow()
    kinds, keys = often["kind"].to_numpy(), np.ascontiguousarray(often["key"].to_numpy()).view(np.uint64)
    words, pairs = np.unique(keys[kinds == 0]), np.unique(keys[kinds == 1])
    # Hashes are unsigned: those that are negative as longs are the largest.
    smallest = found.filter("kind = 2").orderBy(F.col("key") < 0, "key").limit(SMALLEST_HASHES).toArrow()["key"].to_numpy()
    largest = int(smallest.view(np.uint64).max()) if len(smallest) else 0
    vocabulary = len(smallest) if len(smallest) < SMALLEST_HASHES else (SMALLEST_HASHES - 1) * 2.0**64 / largest
    counted = training.mapInArrow(lambda batches: exact_counts(batches, words, pairs), "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(len(words) + len(pairs) + 2, np.int64)
    totals[counted["at"].to_numpy()] = counted["n"].to_numpy()
    return Common(words, totals[1 : len(words) + 1], pairs, totals[len(words) + 2 :], tokens, float(vocabulary))


def packed(**columns) -> bytes:
    """Columns as bytes that ``unpacked`` reads."""
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(content: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(content).read_next_batch()


PAIRS = "shard int, batch long, contexts binary, runs binary, words binary, docs binary, training binary, own binary"


def sent_pairs(batches: Iterator[pa.RecordBatch], common: Common, shards: int) -> Iterator[pa.RecordBatch]:
    """For each batch of (id, text, learns): what common words and pairs add to its texts, and all other pairs by shard."""
    single = common.single()
    number = TaskContext.get().partitionId() << 24
    for whole in joined(batches, SENT_DOCUMENTS):
        for batch in [whole.slice(i, BATCH_DOCUMENTS) for i in range(0, whole.num_rows, BATCH_DOCUMENTS)]:
            number += 1
            contexts, words, counts = token_pairs(batch.column(1))
            docs = np.repeat(np.arange(len(counts)), counts)
            context_at, word_at = places(common.words, contexts), places(common.words, words)
            keys = pair_keys(contexts, words)
            pair_at = places(common.pairs, keys)
            pair_at[(context_at < 0) | (word_at < 0)] = -1
            of_word = common.word_counts[context_at[context_at >= 0]]
            at = np.flatnonzero(pair_at >= 0)
            chance = (common.pair_counts[pair_at[at]] + PRIOR * single[word_at[at]]) / (common.word_counts[context_at[at]] + PRIOR)
            add = lambda where, what: np.bincount(docs[where], what, minlength=len(counts))
            own = packed(
                id=batch.column(0), learns=batch.column(2), tokens=counts, base=add(context_at >= 0, np.log10(of_word + 0.5)),
                known=add(context_at >= 0, of_word > 0), score=add(at, np.log10(chance)),
            )
            rows = [(-1 - number % shards, number, None, None, None, None, None, own)]
            rest = np.flatnonzero(pair_at < 0)
            # A common context is spread over all shards: its count is known everywhere.
            shard = (np.where(context_at >= 0, keys, contexts * np.uint64(0xD6E8FEB86659FD93))[rest] >> np.uint64(20)) % np.uint64(shards)
            order = rest[np.argsort(contexts[rest], kind="stable")]
            by_shard = np.zeros(len(contexts), np.uint32)
            by_shard[rest] = shard
            order = order[np.argsort(by_shard[order].astype(np.uint16 if shards < 1 << 16 else np.uint32), kind="stable")]
            codes = np.where(word_at >= 0, word_at, COMMON_CODES + words % np.uint64((1 << 32) - COMMON_CODES)).astype(np.uint32)
            learns = np.packbits(batch.column(2).to_numpy(zero_copy_only=False).astype(bool), bitorder="little").tobytes()
            ends = np.searchsorted(by_shard[order], np.arange(shards), side="right")
            for one, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
                if start < end:
                    mine = order[start:end]
                    firsts = np.flatnonzero(np.append(True, contexts[mine[1:]] != contexts[mine[:-1]]))
                    runs = np.diff(np.append(firsts, len(mine))).astype(np.uint32)
                    rows.append((one, number, contexts[mine[firsts]].tobytes(), runs.tobytes(), codes[mine].tobytes(), docs[mine].astype(np.uint16).tobytes(), learns, None))
            kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 6]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], [part.split()[0] for part in PAIRS.split(", ")])


class PairTrie:
    """Contexts, their successors and the probabilities of these, from sorted pairs."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray, common: Common):
        single = common.single()
        firsts = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])) if len(contexts) else np.zeros(0, np.int64)
        keys, ends = contexts[firsts], np.append(firsts[1:], len(contexts))[: len(firsts)]
        totals = np.add.reduceat(counts, firsts) if len(firsts) else counts
        self.contexts = EliasFano(keys)
        self.pointers = EliasFano(np.append(firsts, len(contexts)).astype(np.uint64))
        self.totals = EliasFano(np.append(0, np.cumsum(totals)).astype(np.uint64))
        known = places(common.words, keys)
        of_context = np.where(known >= 0, common.word_counts[known] if len(common.words) else 0, totals)
        # Successors grow from one context to the next by the largest of each.
        largest = words[ends - 1].astype(np.uint64) + np.uint64(1)
        offsets = np.cumsum(largest) - largest
        sizes = ends - firsts
        self.successors = EliasFano(words + np.repeat(offsets, sizes))
        chance = (counts + PRIOR * single[np.minimum(words, len(single) - 1)]) / np.repeat(of_context + PRIOR, sizes)
        self.logs = np.minimum(np.rint(-LOG_STEPS * np.log10(chance)), 255).astype(np.uint8)

    def find_contexts(self, keys: np.ndarray) -> np.ndarray:
        at = self.contexts.search(keys)
        inside = np.flatnonzero(at < self.contexts.size)
        found = np.full(len(keys), -1)
        hit = inside[self.contexts.get(at[inside]) == keys[inside]]
        found[hit] = at[hit]
        return found

    def context_counts(self, at: np.ndarray) -> np.ndarray:
        return (self.totals.get(at + 1) - self.totals.get(at)).astype(np.int64)

    def ranges(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First successor of each context, the end of its successors, and what they are relative to."""
        start, end = self.pointers.get(at).astype(np.int64), self.pointers.get(at + 1).astype(np.int64)
        before = np.zeros(len(at), np.uint64)
        later = np.flatnonzero(start > 0)
        before[later] = self.successors.get(start[later] - 1) + np.uint64(1)
        return start, end, before

    def pair_logs(self, end: np.ndarray, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        """log10 of the stored probability of a word after a context with this range; NaN if the pair is not stored."""
        wanted = before + words
        at = self.successors.search(wanted)
        inside = np.flatnonzero(at < end)
        hit = inside[self.successors.get(at[inside]) == wanted[inside]]
        logs = np.full(len(words), np.nan)
        logs[hit] = self.logs[at[hit]] / -LOG_STEPS
        return logs


def score_shard(rows: list[dict], common: Common) -> Iterator[tuple[int | None, bytes | None, int]]:
    """For each batch the sums of its texts in this shard; then the number of contexts learnt here that are not common."""
    single = common.single()
    get = lambda name, kind: np.concatenate([np.frombuffer(row[name], kind) for row in rows])
    keys, inverse = np.unique(get("contexts", np.uint64), return_inverse=True)
    context = np.repeat(inverse.astype(np.uint64), get("runs", np.uint32))
    words = get("words", np.uint32).astype(np.uint64)
    docs = [np.frombuffer(row["docs"], np.uint16) for row in rows]
    learns = np.concatenate([np.unpackbits(np.frombuffer(row["training"], np.uint8), bitorder="little")[own] for row, own in zip(rows, docs)]).astype(bool)
    pairs, of_pair = np.unique(context << np.uint64(32) | words, return_inverse=True)
    counts = np.bincount(of_pair[learns], minlength=len(pairs))
    learnt = np.flatnonzero(counts)
    pair_context, pair_word = (pairs >> np.uint64(32)).astype(np.int64), pairs & np.uint64((1 << 32) - 1)
    trie = PairTrie(keys[pair_context[learnt]], pair_word[learnt], counts[learnt], common)

    at = trie.find_contexts(keys)
    seen = np.flatnonzero(at >= 0)
    totals, ends, before = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.uint64)
    totals[seen] = trie.context_counts(at[seen])
    _, ends[seen], before[seen] = trie.ranges(at[seen])
    known = places(common.words, keys)
    rare = known < 0
    totals = np.where(rare, totals, common.word_counts[known] if len(common.words) else 0)
    logs = trie.pair_logs(ends[pair_context], before[pair_context], pair_word)
    unseen = np.isnan(logs)
    logs[unseen] = np.log10(PRIOR * single[np.minimum(pair_word[unseen], len(single) - 1)] / (totals[pair_context[unseen]] + PRIOR))

    base, context = np.where(rare, np.log10(totals + 0.5), 0.0), context.astype(np.int64)
    start = 0
    for row, own in zip(rows, docs):
        part, start = slice(start, start + len(own)), start + len(own)
        used = np.unique(own)
        add = lambda values: np.bincount(own, values)[used]
        sums = packed(doc=used, base=add(base[context[part]]), known=add((rare & (totals > 0))[context[part]]).astype(np.uint16 if len(own) < 1 << 16 else np.uint32), score=add(logs[of_pair[part]]).astype(np.float32))
        yield row["batch"], sums, 0
    yield None, None, int((rare & (totals > 0)).sum())


def shard_sums(batches: Iterator[pa.RecordBatch], common: Common) -> Iterator[pa.RecordBatch]:
    """Sums by batch from rows sorted by shard; what is known of the texts themselves passes through."""

    def out(rows) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int64()))], ["batch", "sums", "contexts"])

    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if row["shard"] < 0:
                yield out([(row["batch"], row["own"], 0)])
                continue
            if held and held[0]["shard"] != row["shard"]:
                yield out(list(score_shard(held, common)))
                held = []
            held.append(row)
    if held:
        yield out(list(score_shard(held, common)))


def document_scores(batches: Iterator[pa.RecordBatch], log_tokens: float) -> Iterator[pa.RecordBatch]:
    """Scores of the texts of each batch, from sums sorted by batch."""

    def total(parts: list[bytes]) -> pa.RecordBatch:
        read = [unpacked(part) for part in parts]
        texts = next(part for part in read if "id" in part.schema.names)
        base, known, score = (texts[name].to_numpy(zero_copy_only=False).astype(float) for name in ("base", "known", "score"))
        for part in read:
            if "doc" in part.schema.names:
                docs = part["doc"].to_numpy()
                base[docs] += part["base"].to_numpy()
                known[docs] += part["known"].to_numpy()
                score[docs] += part["score"].to_numpy()
        tokens = texts["tokens"]
        base -= tokens.to_numpy() * log_tokens
        columns = [texts["id"], texts["learns"], tokens, pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)]
        return pa.RecordBatch.from_arrays(columns, ["id", "learns", "n_tokens", "n_known", "base_score", "score"])

    held, current = [], None
    for batch in batches:
        for number, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if held and number != current:
                yield total(held)
                held = []
            current = number
            held.append(sums)
    if held:
        yield total(held)


def score_texts(docs: DataFrame, learns: Column, doc_id: str = "doc_id", text: str = "text", common_share: float = COMMON_SHARE, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per input row: id, learns, n_tokens, n_known, train_tokens, base_score and score.

    The model is learnt from the rows where ``learns`` is true and scores all.  Tokens are the words of a text, A-Z in
    lower case, and its end; NULL counts as an empty text.  ``base_score`` is the log10 probability by smoothed counts
    of single words, ``score`` that of the pair model.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    common = common_counts(rows.filter("learns").select("text"), common_share)
    shards = math.ceil((common.tokens + 1) / shard_tokens)
    pairs = rows.mapInArrow(lambda batches: sent_pairs(batches, common, shards), PAIRS)
    sums = pairs.repartition("shard").sortWithinPartitions("shard").mapInArrow(lambda batches: shard_sums(batches, common), "batch long, sums binary, contexts long")
    sums = write_and_reload(spark, sums, "pair_sums")
    distinct = int(sums.agg(F.coalesce(F.sum("contexts"), F.lit(0))).first()[0]) + int((common.word_counts > 0).sum())
    log_tokens = math.log10(common.tokens + 0.5 * (distinct + 1))
    schema = f"id {dict(rows.dtypes)['id']}, learns boolean, n_tokens long, n_known long, base_score double, score double"
    by_batch = sums.filter("batch is not null").select("batch", "sums").repartition("batch").sortWithinPartitions("batch")
    scored = by_batch.mapInArrow(lambda batches: document_scores(batches, log_tokens), schema)
    return scored.withColumn("train_tokens", F.lit(common.tokens).cast("long"))
