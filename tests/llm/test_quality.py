"""Measures compared with plain counts; verdicts and ablation with the failures of each rule."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from terrasol.llm import quality
from tests.llm.conftest import ODD_TEXTS, documents

TEXTS = [
    *ODD_TEXTS,
    "one two three four five six one two three four five seven one two",
    "$$$ | | <> #\nsame line\nsame line\n \n \nother",
    "GOOD!! WORDS!! SHOUTED!! ALL!! THE!! TIME!! FOR!! NO!! CLEAR!! REASON!! AT!! ALL!!",
    "a plain sentence of more than ten words that nobody would want to lose from a corpus",
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeats = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def test_measures_match_plain_counts(spark):
    found = quality.rule_ledger(documents(spark, TEXTS)).select("doc_id", "ledger.*").collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == dict(enumerate(map(plain, TEXTS)))


def test_policy_keeps_clean_text_and_own_columns(spark):
    docs = documents(spark, TEXTS).withColumn("ledger", F.lit("own")).withColumn("doc", F.lit(1))
    kept = quality.apply_policy(docs)
    assert kept.columns == docs.columns
    assert [r.text for r in kept.collect()] == [TEXTS[-1]]


def test_ablation_counts_documents_lost_to_one_rule(spark):
    ledgers = quality.rule_ledger(documents(spark, TEXTS))
    failures = [r[0] for r in ledgers.select("ledger.failures").collect()]
    found = {r.rule: (r.n_failed, r.n_only_this) for r in quality.ablation(ledgers, quality.WEB_TEXT).collect()}
    for bit, (name, _) in enumerate(quality.RULES):
        assert found[name] == (sum(f >> bit & 1 for f in failures), failures.count(1 << bit))


def test_empty_table(odd_documents):
    assert quality.rule_ledger(odd_documents.limit(0)).count() == 0
