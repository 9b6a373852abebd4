"""Encoding compared with the tiktoken library, and decoding as a round trip."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from terrasol.llm import bpe
from terrasol.llm.queries import rank_file


@pytest.fixture(scope="module")
def codec():
    with open(rank_file(), "rb") as file:
        return bpe.Codec(file.read(), bpe.SPLIT_PATTERN)


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


@pytest.mark.parametrize("alphabet", ["ab", "thein ", "aé漢 1'　\n!s", "\U000323e7\U00011de3a1 !", "'tsrevmld "])
def test_random_texts_match_library(codec, library, alphabet):
    draw = random.Random(7)
    for size in [*range(1, 60), 5000]:
        text = "".join(draw.choice(alphabet) for _ in range(size))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_operator_matches_library_and_round_trips(codec, library, odd_documents):
    coded = bpe.decode_ids(bpe.encode_texts(odd_documents, rank_file()), rank_file()).withColumn("n", bpe.token_count()).collect()
    assert len(coded) == odd_documents.count()
    for row in coded:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == library.encode_ordinary(row.text or "")
        assert row.n == len(ids)
        assert bytes(row.decoded).decode() == (row.text or "")


def test_empty_table(odd_documents):
    assert bpe.encode_texts(odd_documents.limit(0), rank_file()).count() == 0


def test_large_rank_file_is_refused(odd_documents, tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"")
    os.truncate(path, bpe.MAX_RANK_FILE_BYTES + 1)
    with pytest.raises(ValueError):
        bpe.encode_texts(odd_documents, str(path))
