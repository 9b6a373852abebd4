"""Byte-level BPE encoding and decoding of whole texts.

Texts are split by a pattern, and every match (a pre-token) is merged on its own.  Merging keeps the
parts of a pre-token in a linked list and the mergeable neighbours in a rank queue: one bucket of list
positions per merge rank, with a two-level bitmap of the ranks in use, so that the next rank is a
find-first-set.  A merge costs the same however long the pre-token is, and positions whose neighbour
has changed meanwhile are skipped when their bucket comes up.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasol.llm.batches import bound_batches

# Letters and numbers that the regex package knows and Unicode 16 does not have yet; rank files are
# used with splitters of Unicode 16, for which these are neither.
NEWER_LETTERS = (
    r"\U00000558\U0000058B-\U0000058C\U0000088F\U00000C5C\U00000CDC\U0000208F\U0000209D-\U0000209F\U0000A7CE-\U0000A7CF\U0000A7D2\U0000A7D4\U0000A7DD\U0000A7E2\U0000A7F1\U0000AB6C-\U0000AB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB"
    r"\U00011DF1\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF3\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168"
    r"\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE"
    r"\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
NEWER_NUMBERS = r"\U00011DE0-\U00011DE9\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016FF4-\U00016FF6"

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Ranks in one word of the bitmap, as a power of two.
WORD_BITS = 9
LOW_BITS = (1 << WORD_BITS) - 1
# Pre-tokens that a Python worker remembers: so many of late, and as many from before that.
REMEMBERED = 600_000
# Rank files are sent to every worker; larger ones are refused.
MAX_RANK_FILE_BYTES = 64 << 20


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks by token from the text of a rank file (base64 token, space, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class RankQueue:
    """Merges the parts of one pre-token at a time; empty again after each, and then reused."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.buckets: dict[int, list[int]] = {}
        self.words = [0] * ((max(ranks.values()) >> WORD_BITS) + 1)  # bitmap of the buckets in use

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: always the lowest-ranked pair of neighbours next, the leftmost of equals."""
        ranks, buckets, words = self.ranks, self.buckets, self.words
        if piece in ranks:
            return [ranks[piece]]
        n, top = len(piece), 0
        after = list(range(1, n + 2))  # start of the next part
        before = list(range(-1, n))
        pair = [ranks.get(piece[i : i + 2], -1) for i in range(n - 1)]  # rank of the merge of a part and the next one
        pair += -1, -1
        fresh = enumerate(pair[:-2])
        while True:
            for start, rank in fresh:
                if rank >= 0:
                    if rank in buckets:
                        heappush(buckets[rank], start)
                    else:
                        buckets[rank] = [start]
                        word = rank >> WORD_BITS
                        words[word] |= 1 << (rank & LOW_BITS)
                        top |= 1 << word
            fresh = None
            while top:
                word = (top & -top).bit_length() - 1
                bits = words[word]
                rank = word << WORD_BITS | (bits & -bits).bit_length() - 1
                bucket = buckets[rank]
                if len(bucket) > 1:
                    start = heappop(bucket)
                else:
                    start = bucket[0]
                    del buckets[rank]
                    words[word] = bits = bits & (bits - 1)
                    if not bits:
                        top &= top - 1
                if pair[start] == rank:
                    break  # else its neighbour has changed since
            else:
                break
            middle = after[start]
            end = after[start] = after[middle]
            before[end] = start
            pair[middle] = -1
            left = before[start]
            pair[start] = right_rank = ranks.get(piece[start : after[end]], -1) if end < n else -1
            if left >= 0:
                pair[left] = left_rank = ranks.get(piece[left:end], -1)
                fresh = (start, right_rank), (left, left_rank)
            else:
                fresh = ((start, right_rank),)
        ids, start = [], 0
        while start < n:
            ids.append(ranks[piece[start : after[start]]])
            start = after[start]
        return ids


class Codec(dict):
    """Encoder and decoder of one rank file; as a dict, the packed ids of the pre-tokens met so far."""

    def __init__(self, content: bytes, pattern: str, remembered: int = REMEMBERED):
        super().__init__()
        self.remembered = remembered
        self.ranks = parse_ranks(content)
        self.earlier: dict[str, bytes] = {}
        self.merge = RankQueue(self.ranks).merge
        self.split = regex.compile(pattern).findall
        newer = pattern.replace(r"[^\s\p{L}\p{N}]", r"(?:[^\s\p{L}\p{N}]|NEW)")
        newer = newer.replace(r" ?\p{L}+", rf" ?(?:(?![{NEWER_LETTERS}])\p{{L}})+").replace(r" ?\p{N}+", rf" ?(?:(?![{NEWER_NUMBERS}])\p{{N}})+")
        self.split_newer = regex.compile(newer.replace("NEW", f"[{NEWER_LETTERS}{NEWER_NUMBERS}]")).findall
        self.has_newer = regex.compile(f"[{NEWER_LETTERS}{NEWER_NUMBERS}]").search

    def __missing__(self, piece: str) -> bytes:
        packed = self.earlier.get(piece) or pack_ids(self.merge(piece.encode()))
        if len(piece) < 64:
            if len(self) >= self.remembered:
                self.earlier = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
            split = self.split
        except UnicodeEncodeError:
            split = self.split_newer if self.has_newer(text) else self.split
        return b"".join(map(self.__getitem__, split(text)))

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def codec(content: bytes, pattern: str, remembered: int) -> Codec:
    return Codec(content, pattern, remembered)


def _mapped(spark: SparkSession, ranks_path: str, pattern: str, method: str, remembered: int = REMEMBERED):
    """A column function that applies a method of the codec to every value; NULL counts as empty."""
    with open(ranks_path, "rb") as file:
        content = file.read(MAX_RANK_FILE_BYTES + 1)
    if len(content) > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{ranks_path} is larger than {MAX_RANK_FILE_BYTES} bytes")
    bound_batches(spark)
    sent = spark.sparkContext.broadcast(content)

    @F.arrow_udf("binary")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        call = getattr(codec(sent.value, pattern, remembered), method)
        empty = "" if method == "encode" else b""
        for values in batches:
            yield pa.array([call(value.as_py() or empty) for value in values], pa.binary())

    return apply


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", into: str = "token_ids", pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED) -> DataFrame:
    """Add the ids of every whole text as packed 32-bit integers; NULL and empty texts have no ids.

    A Python worker remembers up to twice ``remembered`` pre-tokens, about 200 bytes each: more take less time.
    """
    return docs.withColumn(into, _mapped(docs.sparkSession, ranks_path, pattern, "encode", remembered)(F.col(text)))


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that packed ids stand for; of the ids of a text, these are its UTF-8 bytes."""
    return docs.withColumn(into, _mapped(docs.sparkSession, ranks_path, SPLIT_PATTERN, "decode")(F.col(ids)))


def token_count(ids: str = "token_ids"):
    """Number of ids in a packed value."""
    return F.expr(f"octet_length({ids}) div 4").cast("long")
