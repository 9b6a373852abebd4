"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "one two three",
    "one two three",
    "one\ttwo three ",
    "Ünïcode – 漢字 \U0001f600 words\nand lines",
    "a " * 3000,
    "ab" * 40000,
    "x\n" * 20 + "tail",
    "\x1c odd\x85blank\u00a0s \n\nend",
]


def documents(spark, texts, ids=None, sources=None):
    """A table with the columns of documents from a list of texts."""
    rows = [
        (ids[i] if ids else i, text, "en", sources[i] if sources else f"s{i % 3}", len(text) if text is not None else None) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Texts with NULLs, blanks, repeats and very long words; identifiers repeat and are missing too."""
    ids = [0, 1, 2, 3, 3, 5, 6, None, 8, None, 10]
    return documents(spark, ODD_TEXTS, ids, [None, "a", "a", "b", "b", "b", None, "a", "c", "", "a"])
