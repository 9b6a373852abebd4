"""Shared lines compared with a plain count in Python, for both ways of looking lines up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from terrasol.llm.lines import drop_repeated_lines
from tests.llm.conftest import documents

BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain(texts, min_docs, min_chars):
    counts = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")})
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < min_chars or counts[key(line)] < min_docs]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


@pytest.mark.parametrize("min_docs,min_chars,max_sent", [(3, 1, 1000), (3, 1, 0), (2, 4, 1000), (4, 0, 1000)])
def test_matches_plain_count(spark, min_docs, min_chars, max_sent):
    draw = random.Random(3)
    pool = ["", " ", "Shared line", "shared line ", "SHARED LINE", "über", "Über", "x", "\x1cx"] + [f"line {i}" for i in range(60)]
    texts = ["\n".join(draw.choice(pool) for _ in range(draw.randrange(12))) for _ in range(60)] + [None, "", None]
    docs = documents(spark, texts).repartition(5)
    found = drop_repeated_lines(docs.withColumnRenamed("lang", "n_lines"), min_docs, min_chars, max_sent=max_sent)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()}
    assert got == dict(enumerate(plain(texts, min_docs, min_chars)))


@pytest.mark.parametrize("max_sent", [1000, 0])
def test_first_document_keeps_shared_lines(spark, max_sent):
    texts = ["own\nshared", "Shared \nb", "copy\nof a text", "copy\nof a text", "shared", "copy\nof a text", "nameless", "nameless", "nameless"]
    docs = documents(spark, texts, [7, 3, 9, 5, None, 6, None, None, None]).repartition(4)
    found = drop_repeated_lines(docs, min_docs=3, max_sent=max_sent, first_by="doc_id")
    got = sorted((r.doc_id or 0, r.text, r.n_dropped) for r in found.collect())
    nameless = [(0, "", 1)] + [(0, "nameless", 0)] * 3
    assert got == [*nameless, (3, "Shared \nb", 0), (5, "copy\nof a text", 0), (6, "", 2), (7, "own", 1), (9, "", 2)]


def test_empty_table(odd_documents):
    found = drop_repeated_lines(odd_documents.limit(0))
    assert found.count() == 0
    assert found.columns == [*odd_documents.columns, "n_lines", "n_dropped"]
