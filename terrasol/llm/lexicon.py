"""Byte-level BPE with a lexicon of frequent words in one minimal acyclic transducer.

The most frequent words of the texts are merged once and compiled into an automaton that shares prefixes
and suffixes.  Its arcs carry numbers that add up to a word's place in the lexicon, and from there to its token
ids.  Tasks memory-map the automaton and follow it for all words of a batch together, one byte at a time;
words that it doesn't hold are merged one by one, exactly.

Tokenizer files are those of the ``tokenizers`` library: a vocabulary, merges in order, and added tokens,
which count wherever their text stands.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasol.llm.batches import bound_batches
from terrasol.llm.bpe import NEWER_LETTERS, NEWER_NUMBERS, SPLIT_PATTERN
from terrasol.llm.eliasfano import mapped

LEXICON_WORDS = 100_000
# Words that are rarer than once in so many bytes are left out of the lexicon.
WORD_SPREAD = 20_000_000
# Longer words are not worth a place in the lexicon.
MAX_WORD_BYTES = 32
# Follows the last byte of a word in the automaton.
END = 256
# Stretches of the arc arrays with a smaller share of free places are not searched any more.
FULL = 0.4
# Offsets that are tried together.
SEARCHED = 512
# Sizes up to which words are merged together.
SHORT = (8, 12, 20, 32)
# Comes after all merges.
NEVER = 1 << 40
# Words that are looked up together.
LOOKED_UP = 500_000
# Words are counted in so many bytes of texts together.
COUNTED_BYTES = 4 << 20
# Tokenizer files are sent to every worker; larger ones are refused.
MAX_FILE_BYTES = 64 << 20

LETTER, NUMBER = rf"(?:(?![{NEWER_LETTERS}])\p{{L}})", rf"(?:(?![{NEWER_NUMBERS}])\p{{N}})"
NEWER = f"[{NEWER_LETTERS}{NEWER_NUMBERS}]"
NEWER_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{NUMBER}+| ?(?:[^\s\p{{L}}\p{{N}}]|{NEWER})+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary: its own, or else the next one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in own else next(others)) for byte in range(256)]


class Tokenizer:
    """Vocabulary, merges and added tokens of one tokenizer file."""

    def __init__(self, content: bytes):
        read = json.loads(content)
        of_character = {character: byte for byte, character in enumerate(byte_characters())}
        ids = read["model"]["vocab"]
        merges = [tuple(merge.split(" ") if isinstance(merge, str) else merge) for merge in read["model"]["merges"]]
        self.merges = {(ids[left], ids[right]): (order, ids[left + right]) for order, (left, right) in enumerate(merges)}
        self.byte_ids = np.array([ids[character] for character in byte_characters()])
        pairs = np.array([left << 32 | right for left, right in self.merges] or [-1])
        self.orders = np.argsort(pairs)
        self.pairs = pairs[self.orders]
        self.merged = np.array([whole for _, whole in self.merges.values()])
        self.byte_orders = self.pair_orders(self.byte_ids[:, None], self.byte_ids[None, :])
        self.tokens = {number: bytes(map(of_character.__getitem__, token)) for token, number in ids.items()}
        self.added = {token["content"]: token["id"] for token in read["added_tokens"]}
        self.tokens |= {number: token.encode() for token, number in self.added.items()}
        self.token_bytes = pa.array([self.tokens.get(number) for number in range(max(self.tokens) + 1)], pa.large_binary())
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cut_at_added = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})").split if longest_first else lambda text: [text]
        self.words = regex.compile(SPLIT_PATTERN).findall
        self.words_newer = regex.compile(NEWER_PATTERN).findall
        self.has_newer = regex.compile(NEWER).search

    def split(self, text: str) -> list[str]:
        """The words that are merged separately and the added tokens between them; together they are the text."""
        try:
            text.encode("latin-1")
            find = self.words
        except UnicodeEncodeError:
            find = self.words_newer if self.has_newer(text) else self.words
        if not any(token in text for token in self.added):
            return find(text)
        parts = self.cut_at_added(text)
        return [word for at, part in enumerate(parts) for word in ([part] if at % 2 else find(part))]

    def merge_short(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Token ids of many short words, a row each, filled up with -1: one merge of every word at a time."""
        columns = np.arange(int(sizes.max()))
        inside = columns < sizes[:, None]
        raw = text[np.where(inside, starts[:, None] + columns, 0)]
        parts = np.where(inside, self.byte_ids[raw], -1)
        orders = np.where(inside[:, 1:], self.byte_orders[raw[:, :-1], raw[:, 1:]], NEVER)
        orders = np.hstack([orders, np.full((len(parts), 1), NEVER)])
        done, rows = np.full(parts.shape, -1), np.arange(len(parts))
        while True:
            at = orders.argmin(axis=1)
            first = orders[np.arange(len(at)), at]
            open_ = first < NEVER
            done[rows[~open_]] = parts[~open_]
            if not open_.any():
                return done
            rows, parts, orders, at, first = (array[open_] for array in (rows, parts, orders, at, first))
            each, later = np.arange(len(at)), columns[:-1] > at[:, None]
            parts[:, :-1] = np.where(later, parts[:, 1:], parts[:, :-1])
            orders[:, :-1] = np.where(later, orders[:, 1:], orders[:, :-1])
            parts[:, -1], orders[:, -1] = -1, NEVER
            parts[each, at] = self.merged[first]
            orders[each, at] = self.pair_orders(parts[each, at], parts[each, np.minimum(at + 1, len(columns) - 1)])
            left = np.flatnonzero(at)
            orders[left, at[left] - 1] = self.pair_orders(parts[left, at[left] - 1], parts[left, at[left]])

    def pair_orders(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair of parts is merged; NEVER for pairs that aren't."""
        wanted = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[found] == wanted) & (right >= 0), self.orders[found], NEVER)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word of any length: always the earliest merge next, and the leftmost of equals."""
        merges = self.merges
        parts = self.byte_ids[list(word)].tolist()
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(*merges[pair], at) for at, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
        heapify(waiting)
        while waiting:
            _, whole, at = heappop(waiting)
            other = after[at]
            if parts[at] < 0 or other == n or merges.get((parts[at], parts[other]), (0, -1))[1] != whole:
                continue  # one of the two parts has changed since
            parts[at], parts[other] = whole, -1
            follows = after[at] = after[other]
            if follows < n:
                before[follows] = at
                if found := merges.get((whole, parts[follows])):
                    heappush(waiting, (*found, at))
            if before[at] >= 0 and (found := merges.get((parts[before[at]], whole))):
                heappush(waiting, (*found, before[at]))
        return [part for part in parts if part >= 0]


class Transducer(NamedTuple):
    """An automaton whose states are offsets into common arrays: the arc of a state for a byte lies that far behind its offset.

    ``owner`` names the state an arc belongs to, ``target`` where it leads, ``output`` what it adds to a word's place.
    ``ids`` from ``starts[place]`` to ``starts[place + 1]`` are the word's token ids.
    """

    owner: np.ndarray
    target: np.ndarray
    output: np.ndarray
    starts: np.ndarray
    ids: np.ndarray

    def find(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Places of the words that start in ``text`` there and have these sizes; -1 for those the lexicon lacks."""
        place = np.full(len(starts), -1)
        at = np.flatnonzero(sizes <= MAX_WORD_BYTES)
        at = at[np.argsort(-sizes[at].astype(np.int8), kind="stable")]
        ends = np.searchsorted(-sizes[at], -np.arange(MAX_WORD_BYTES + 2), side="left")  # words longer than each size
        state, total, first = np.zeros(len(at), np.int32), np.zeros(len(at), np.int32), starts[at]
        for step in range(int(sizes[at[0]]) if len(at) else 0):
            open_ = ends[step]
            arc = state[:open_] + text[first[:open_] + step]
            state[:open_] = np.where(self.owner[arc] == state[:open_], self.target[arc], self.dead)
            total[:open_] += self.output[arc]
        arc = state + END
        known = self.owner[arc] == state
        place[at[known]] = total[known] + self.output[arc[known]]
        return place

    @property
    def dead(self) -> int:
        """A state without arcs."""
        return len(self.owner) - END - 1


def shared_states(words: list[bytes]) -> tuple[list[tuple[tuple[int, int], ...]], int]:
    """States of the minimal automaton of sorted different words as tuples of (byte, state), and its first state.

    States without a common continuation with later words are closed at once; equal ones are one state.
    """
    known: dict[tuple, int] = {(): 0}
    open_: list[list[tuple[int, int]]] = [[]]
    path: list[int] = []

    def close(depth: int) -> None:
        while len(path) > depth:
            arcs = tuple(open_.pop())
            open_[-1].append((path.pop(), known.setdefault(arcs, len(known))))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(path, word)) if a != b), min(len(path), len(word)))
        close(shared)
        for byte in (*word[shared:], END):
            path.append(byte)
            open_.append([])
    close(0)
    first = known.setdefault(tuple(open_[0]), len(known))
    return list(known), first


def compile_words(words: dict[bytes, list[int]]) -> Transducer:
    """The transducer from words to token ids."""
    ordered = sorted(words)
    # The end of a word comes after its last byte and, as the largest, after all longer words that start with it.
    ordered.sort(key=lambda word: (*word, END))
    states, first = shared_states(ordered)
    below = [1] * len(states)  # words that end below a state; states come after those their arcs lead to
    for state, arcs in enumerate(states[1:], 1):
        below[state] = sum(below[target] for _, target in arcs)
    offsets, size = place_states(states, first)
    owner = np.full(size, -1, np.int32)
    target, output = np.zeros((2, size), np.int32)
    for state, arcs in enumerate(states):
        passed = 0
        for byte, leads in arcs:
            at = offsets[state] + byte
            owner[at], target[at], output[at] = offsets[state], offsets[leads], passed
            passed += below[leads]
    starts = np.cumsum([0, *(len(words[word]) for word in ordered)])
    return Transducer(owner, target, output, starts, np.array([i for word in ordered for i in words[word]], np.int32))


def place_states(states: list[tuple[tuple[int, int], ...]], first: int) -> tuple[list[int], int]:
    """An offset for each state such that no two arcs meet, the first state's being 0; and the size of the arrays."""
    arcs = sum(map(len, states))
    free = np.ones(2 * arcs + 4 * END, bool)
    unused = free.copy()  # offsets without a state
    offsets, start = [0] * len(states), 0
    for state in sorted(range(1, len(states)), key=lambda s: (s != first, -len(states[s]))):
        taken = np.array([byte for byte, _ in states[state]])
        at = start
        while state != first:
            fits = unused[at : at + SEARCHED].copy()
            for byte in taken:
                fits &= free[at + byte : at + byte + SEARCHED]
            if fits.any():
                at += int(fits.argmax())
                break
            at += SEARCHED
            if at + SEARCHED + END > len(free):
                free, unused = (np.append(part, np.ones(len(free), bool)) for part in (free, unused))
        free[at + taken], unused[at] = False, False
        offsets[state] = at
        while free[start : start + 2 * END].mean() < FULL:
            start += END // 4
    last = int(np.flatnonzero(~free)[-1]) if arcs else 0
    offsets[0] = last + 1
    return offsets, last + END + 2


class Encoder:
    """Turns texts into token ids, and back, with one tokenizer and one lexicon."""

    def __init__(self, content: bytes, lexicon: Transducer):
        self.tokenizer = Tokenizer(content)
        self.lexicon = Transducer(*map(mapped, lexicon))
        self.added = {token.encode(): number for token, number in self.tokenizer.added.items()}

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each."""
        joined = "".join(words)
        raw = joined.encode()
        sizes = np.fromiter(map(len, words if len(raw) == len(joined) else map(str.encode, words)), np.int64, len(words))
        starts = np.cumsum(sizes) - sizes
        text = np.frombuffer(raw, np.uint8)
        places = self.lexicon.find(text, starts, sizes)
        counts = np.where(places < 0, 0, self.lexicon.starts[places + 1] - self.lexicon.starts[places])
        others = np.flatnonzero(places < 0)
        merged = []
        if self.added:
            numbers = np.array([self.added.get(raw[start : start + size], -1) for start, size in zip(starts[others].tolist(), sizes[others].tolist())], np.int64)
            merged.append((others[numbers >= 0], numbers[numbers >= 0][:, None]))
            others = others[numbers < 0]
        for above, size in zip((0, *SHORT), SHORT):
            at = others[(sizes[others] > above) & (sizes[others] <= size)]
            if len(at):
                merged.append((at, self.tokenizer.merge_short(text, starts[at], sizes[at])))
        for at in others[sizes[others] > SHORT[-1]]:
            merged.append((np.array([at]), np.array([self.tokenizer.merge(raw[starts[at] : starts[at] + sizes[at]])])))
        for at, found in merged:
            counts[at] = (found >= 0).sum(axis=1)
        ends = np.cumsum(counts)
        firsts = ends - counts
        from_lexicon = np.repeat(self.lexicon.starts[places] - firsts, counts) + np.arange(int(ends[-1]) if len(ends) else 0)
        ids = self.lexicon.ids[np.minimum(from_lexicon, len(self.lexicon.ids) - 1)] if len(self.lexicon.ids) else np.zeros(len(from_lexicon), np.int32)
        for at, found in merged:
            inside = found >= 0
            ids[(firsts[at][:, None] + np.arange(found.shape[1]))[inside]] = found[inside]
        return ids, counts

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Ids of each text.  Words of short texts are looked up together, those of long ones in parts."""
        held: list[str] = []
        ids, sizes, in_text = [], [], [0]

        def look_up() -> None:
            found, counts = self.word_ids(held)
            ids.append(found)
            sizes.append(counts)
            held.clear()

        for text in texts:
            words = self.tokenizer.split(text)
            in_text.append(in_text[-1] + len(words))
            for start in range(0, len(words), LOOKED_UP):
                held += words[start : start + LOOKED_UP]
                if len(held) >= LOOKED_UP:
                    look_up()
        look_up()
        ends = np.append(0, np.cumsum(np.concatenate(sizes)))
        return pa.ListArray.from_arrays(pa.array(ends[in_text], pa.int32()), pa.array(np.concatenate(ids)))

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """What each list of ids stands for; the bytes of all lists are put together at once."""
        found = self.tokenizer.token_bytes.take(ids.flatten())
        _, starts, joined = found.buffers()
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = np.frombuffer(starts, np.int64)[np.append(0, np.cumsum(sizes))].tolist() if len(found) else [0] * (len(ids) + 1)
        raw = memoryview(joined or b"")
        return [bytes(raw[start:end]) for start, end in zip(ends, ends[1:])]


def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each part of up to MAX_WORD_BYTES comes between two spaces of the texts; a part may come in several rows."""

    def counted(texts: list[pa.Array]) -> pa.RecordBatch:
        parts = pc.split_pattern(pa.concat_arrays(texts), " ").flatten()
        sizes = pc.binary_length(parts)
        found = parts.filter(pc.and_(pc.greater(sizes, 0), pc.less_equal(sizes, MAX_WORD_BYTES))).value_counts()
        return pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["part", "n"])

    held, size = [], 0
    for batch in batches:
        held.append(batch.column(0))
        size += batch.nbytes
        if size >= COUNTED_BYTES:
            yield counted(held)
            held, size = [], 0
    if held:
        yield counted(held)


def frequent_words(docs: DataFrame, tokenizer: Tokenizer, text: str = "text", words: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of a table of texts.

    What stands between two spaces is counted over all texts.  What comes at least once in WORD_SPREAD bytes, and of that
    so many as ``words``, is collected and split into words: only so much can be that frequent, however long the texts.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    found = docs.select(F.col(text).cast("string")).mapInArrow(count_parts, "part string, n long")
    often = found.groupBy("part").agg(F.sum("n").alias("count")).filter(F.col("count") > max(1, size // WORD_SPREAD)).orderBy(F.desc("count"), "part").limit(words)
    counts: Counter[str] = Counter()
    for row in often.collect():
        for word in tokenizer.split(" " + row.part):
            counts[word] += row["count"]
    encoded = (word.encode() for word, _ in counts.most_common() if word not in tokenizer.added)
    return [word for word in encoded if len(word) <= MAX_WORD_BYTES]


def read_tokenizer(path: str) -> bytes:
    with open(path, "rb") as file:
        content = file.read(MAX_FILE_BYTES + 1)
    if len(content) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return content


def build_lexicon(docs: DataFrame, tokenizer_path: str, text: str = "text", words: int = LEXICON_WORDS) -> Transducer:
    """Compile the most frequent words of a table of texts; any lexicon of a tokenizer suits any texts."""
    tokenizer = Tokenizer(read_tokenizer(tokenizer_path))
    return compile_words({word: tokenizer.merge(word) for word in frequent_words(docs, tokenizer, text, words)})


@lru_cache(maxsize=2)
def encoder(content: bytes, lexicon: Broadcast | None) -> Encoder:
    return Encoder(content, lexicon.value if lexicon else compile_words({}))


def encode_texts(docs: DataFrame, tokenizer_path: str, lexicon: Transducer | None = None, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as an array; NULL and empty texts have none.

    Without a lexicon, one is built from the texts first.  A column named like the new one is replaced.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    content = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    sent = spark.sparkContext.broadcast(build_lexicon(docs, tokenizer_path, text) if lexicon is None else lexicon)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield encoder(content.value, sent).encode(value.as_py() or "" for value in texts)

    return docs.withColumn(into, encode(F.col(text)))


def decode_ids(docs: DataFrame, tokenizer_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text that an array of token ids stands for, added tokens included; bytes that are no UTF-8 become U+FFFD.

    NULL counts as no ids.  A column named like the new one is replaced.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    content = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in batches:
            yield pa.array([text.decode(errors="replace") for text in encoder(content.value, None).decode(arrays)], pa.string())

    return docs.withColumn(into, decode(F.col(ids)))
