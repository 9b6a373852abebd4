"""The stages of the corpus pipeline on small documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import ODD_TEXTS, documents


def test_stages_keep_clean_documents(spark, tmp_path):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(2, 9)))
    clean = ["\n".join(" ".join(word() for _ in range(12)) for _ in range(8)) for _ in range(40)]
    texts = [text + "\nAll rights reserved." for text in clean] + [clean[0].replace(" ", "  ")] + ODD_TEXTS
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append({r.doc_id: r.text for r in docs.collect()})
    rules, lines, near, mix = seen
    assert set(range(41)) <= set(rules) and len(rules) < len(texts)
    assert [lines[i] for i in range(40)] == [texts[0], *clean[1:]]
    assert set(range(40)) <= set(near) and 40 not in near
    assert set(mix) <= set(near)
    coded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r.n_tokens * 4 == len(r.token_ids) for r in coded)


def test_texts_with_many_copies_stay_once(spark):
    """Made-up texts, one of them in twelve copies."""
    texts = ["first line of a copied text\nand its second line"] * 12 + ["another text"]
    docs = documents(spark, texts).repartition(3)
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_shared_lines(spark, docs, "").collect()}
    assert left == {0: texts[0], 12: "another text"}


def test_other_columns_stay(spark):
    """Made-up texts with columns named like those that the line operator adds."""
    docs = documents(spark, ["a shared line\nown line"] * 10 + ["another text"]).selectExpr("*", "doc_id + 70 as n_lines", "'mine' as n_dropped")
    left = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert left.columns == docs.columns
    assert {(row.doc_id + 70, "mine") for row in left.collect()} == {(row.n_lines, row.n_dropped) for row in left.collect()}


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
