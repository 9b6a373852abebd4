"""Encoding with a compiled lexicon, compared with the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from terrasol.llm import lexicon, queries
from tests.llm.conftest import ODD_TEXTS, documents

ADDED = ["<|endoftext|>", "a<|endoftext|><|endoftext|> b", "x<|endoftext|", " <|endoftext|>\n"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def library_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_transducer_finds_exactly_its_words():
    draw = random.Random(3)
    words = {bytes(draw.choices(b"ab\0\xff", k=draw.randrange(1, 9))) for _ in range(2000)}
    held = {word: [number, number + 1][: number % 3] for number, word in enumerate(sorted(words)[::2])}
    compiled = lexicon.compile_words(held)
    asked = sorted(words)
    sizes = np.array([*map(len, asked)])
    places = compiled.find(np.frombuffer(b"".join(asked), np.uint8), np.cumsum(sizes) - sizes, sizes)
    found = {word: compiled.ids[compiled.starts[at] : compiled.starts[at + 1]].tolist() for word, at in zip(asked, places) if at >= 0}
    assert found == held


def test_suffixes_are_shared():
    prefixes = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    states, _ = lexicon.shared_states(sorted((p + "ending").encode() for p in prefixes))
    assert len(states) < 20


@pytest.mark.parametrize("alphabet", ["ab", "thein ", "aé漢 1'　\n!s", "\U000323e7\U00011de3a1 !", "'tsrevmld "])
def test_random_texts_match_library(path, library, alphabet):
    draw = random.Random(7)
    texts = ["".join(draw.choices(alphabet, k=size)) for size in [*range(60), 5000]]
    frequent = lexicon.Tokenizer(lexicon.read_tokenizer(path))
    held = {word: frequent.merge(word) for word in (b" the", b"in", b"a", b"ab", b" he")}
    for words in ({}, held):
        encoder = lexicon.Encoder(lexicon.read_tokenizer(path), lexicon.compile_words(words))
        assert encoder.encode(texts).to_pylist() == [library_ids(library, text) for text in texts]


def test_query_matches_library_and_round_trips(spark, library, tmp_path):
    texts = [*ODD_TEXTS, *ADDED]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {row.doc_id: row for row in queries.lexicon_token_digests(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        ids = library_ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        expected = (len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in (",".join(map(str, ids)), decoded)))
        assert tuple(rows[doc_id])[1:] == expected


def test_long_texts_are_looked_up_in_parts(path, library, monkeypatch):
    monkeypatch.setattr(lexicon, "LOOKED_UP", 7)
    encoder = lexicon.Encoder(lexicon.read_tokenizer(path), lexicon.compile_words({}))
    texts = ["one two three four five six seven eight nine ten", "", "x " * 30, "end"]
    assert encoder.encode(texts).to_pylist() == [library_ids(library, text) for text in texts]


def test_parts_between_spaces_are_counted_in_bounded_pieces(monkeypatch):
    texts = ["a b  a", None, "", "é" * 16 + " " + "é" * 17, "b\na b"]
    batches = [pa.RecordBatch.from_pydict({"text": pa.array([text], pa.string())}) for text in texts]
    for size, pieces in ((1 << 20, 1), (1, 5)):
        monkeypatch.setattr(lexicon, "COUNTED_BYTES", size)
        found = list(lexicon.count_parts(iter(batches)))
        assert len(found) == pieces
        counts = pa.Table.from_batches(found).group_by("part").aggregate([("n", "sum")]).to_pylist()
        assert {row["part"]: row["n_sum"] for row in counts} == {"a": 2, "b": 2, "é" * 16: 1, "b\na": 1}


def test_lists_of_ids_are_decoded_together(path, library):
    encoder = lexicon.Encoder(lexicon.read_tokenizer(path), lexicon.compile_words({}))
    texts = ["one two", None, "", "漢 <|endoftext|>"]
    ids = pa.array([text if text is None else library_ids(library, text) for text in texts], pa.list_(pa.int32()))
    assert encoder.decode(ids) == [(text or "").encode() for text in texts]
    assert encoder.decode(ids[2:]) == [b"", texts[3].encode()]
    assert encoder.decode(ids[:0]) == []


def test_empty_table(spark, path, odd_documents):
    coded = lexicon.decode_ids(lexicon.encode_texts(odd_documents.limit(0), path), path)
    assert coded.count() == 0


def test_large_tokenizer_file_is_refused(path, tmp_path):
    large = tmp_path / "tokenizer"
    large.write_bytes(b"")
    os.truncate(large, lexicon.MAX_FILE_BYTES + 1)
    with pytest.raises(ValueError):
        lexicon.read_tokenizer(str(large))
