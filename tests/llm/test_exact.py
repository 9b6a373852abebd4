"""Exact duplicates compared with a plain grouping in Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from terrasol.llm.exact import exact_groups


def grouped(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for text, members in groups.items():
        members.sort()
        digest = hashlib.sha256(text.encode()).digest()
        out += [(member[3], members[0][3], len(members), i == 0, digest) for i, member in enumerate(members)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("partitions", [1, 40])
def test_matches_plain_grouping(odd_documents, partitions):
    docs = odd_documents.repartition(partitions)
    for _ in range(3):
        docs = docs.unionAll(odd_documents.repartition(partitions))
    found = sorted([(r.id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in exact_groups(docs).collect()], key=repr)
    assert found == grouped([(r.doc_id, r.text) for r in docs.collect()])


def test_entries_merge_across_batches(spark, odd_documents):
    docs = odd_documents.unionAll(odd_documents).coalesce(1)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = sorted([(r.id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in exact_groups(docs).collect()], key=repr)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert found == grouped([(r.doc_id, r.text) for r in docs.collect()])


def test_empty_table(odd_documents):
    assert exact_groups(odd_documents.limit(0)).count() == 0
