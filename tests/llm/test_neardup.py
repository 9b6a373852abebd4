"""Near duplicates compared with all pairs of fingerprints; components with a plain union of links."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from terrasol.llm import neardup
from terrasol.llm.components import component_ids
from tests.llm.conftest import ODD_TEXTS, documents


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lower.encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, links):
    name = {node: node for node in nodes}
    for _ in nodes:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
        if not changed:
            break
    return name


def test_fingerprints_match_plain_count():
    for text in [*ODD_TEXTS, "One two THREE four", "É é e three"]:
        assert neardup.fingerprint((text or "").encode(), 3) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 7])
def test_bucket_links_connect_what_all_pairs_do(max_bits):
    draw = np.random.default_rng(max_bits)
    centres = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = draw.choice(centres, 700)
    for _ in range(4):
        values ^= np.uint64(1) << draw.integers(0, 64, 700).astype(np.uint64)
    buckets = np.sort(draw.choice([1, 2, 3, 3, 3, 9], 700))
    roots = neardup.bucket_links(values, buckets, np.full(700, 2), max_bits)
    links = [(i, j) for i, j in combinations(range(700), 2) if buckets[i] == buckets[j] and int(values[i] ^ values[j]).bit_count() <= max_bits]
    name = smallest_reachable(range(700), links)
    assert {(roots[i] == roots[j]) == (name[i] == name[j]) for i, j in combinations(range(700), 2)} == {True}


def test_operator_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 16)  # buckets of more than one block, on few rows
    draw = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    texts = [*ODD_TEXTS]
    for _ in range(8):
        base = [draw.choice(words) for _ in range(300)]
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randrange(8)):
                copy[draw.randrange(300)] = draw.choice(words)
            texts.append(" ".join(copy))
    ids = [None if i % 17 == 5 else 1000 - i for i in range(len(texts))]
    found = neardup.near_duplicates(documents(spark, texts, ids)).collect()
    prints = [plain_fingerprint(text) for text in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if (prints[i] ^ prints[j]).bit_count() <= 3]
    name = smallest_reachable(range(len(texts)), links)
    smallest = {}
    for i, doc_id in enumerate(ids):
        if doc_id is not None:
            smallest[name[i]] = min(doc_id, smallest.get(name[i], doc_id))
    expected = [(ids[i], prints[i], smallest.get(name[i])) for i in range(len(texts))]
    assert sorted([(r.id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in found], key=repr) == sorted(expected, key=repr)
    assert len({r.component_id for r in found}) < len(texts) - 20


def test_one_document_of_each_component_stays(spark, odd_documents):
    long = " ".join(f"w{i}" for i in range(400))
    docs = odd_documents.unionByName(documents(spark, [long, long + " end", long, "other words here"], [40, 30, 30, 50]))
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    components = {r.component_id for r in neardup.near_duplicates(docs).collect()}
    rows = kept.collect()
    assert {r.doc_id for r in rows} == components
    assert [r.doc_id for r in rows if (r.text or "").startswith("w0")] == [30]
    assert len([r for r in rows if r.doc_id is not None]) == len(components - {None})


def test_components_of_long_chains(spark):
    draw = random.Random(4)
    nodes = list(range(-30, 170))
    draw.shuffle(nodes)
    links = [(a, b) for a, b in zip(nodes[:120], nodes[1:120])] + [(a, b) for a, b in zip(nodes[130:], nodes[131:])] + [(5, 5)]
    found = {r.node: r.component for r in component_ids(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    name = smallest_reachable(nodes, links)
    assert found == {node: name[node] for a, b in links if a != b for node in (a, b)}


def test_empty_table(odd_documents):
    assert neardup.near_duplicates(odd_documents.limit(0)).count() == 0
