"""Repair of conversations whose turns are blank, repeated, cut off or out of order, by the cheapest edits.

A repaired conversation has an optional system turn and then user and assistant turns in alternation, the last one
by the assistant; or no turn at all.  Keeping a turn is free, giving it the role of user or assistant costs 1, deleting
it 2, and an empty turn may be inserted anywhere for 5.  Blank and repeated turns must go; a turn that stays although
it is cut off costs 5 more.

Every turn becomes a symbol for its role and fault.  Pairs of symbols that often stand together are replaced by new
ones, round by round (Re-Pair), which gives a small grammar for all conversations.  Each rule has one matrix: for
every state before and after the turns it stands for, the least cost and the edits as a rope.  Matrices multiply
in (min, +), so that each is made once from those of its two symbols, and a conversation is a short product.

A conversation is split by ranges of its turn numbers; tasks work on such segments, and only their matrices
(16 letters a turn at most) and edits (one letter a turn) meet in one place.  Texts are never gathered.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasol.plans.common import write_and_reload

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = [".", "!", "?"]
# Turn numbers in one segment.
SEGMENT_TURNS = 4096
# Turns without a number are a segment before all others.
NO_SEGMENT = -(1 << 63)

# Symbols of a turn: a letter for each fault (none, cut off, blank, repeated) and role (by its initial; x: any other).
ROLES = "suax"
SYMBOLS = {"": "abcd", "truncated": "efgh", "blank": "ijkl", "duplicate": "mnop"}
TO_ROLES = str.maketrans("".join(SYMBOLS.values()), ROLES * 4)
LEGAL_PAIRS = ("su", "ua", "au")

# What a repaired conversation ends with so far: nothing, the system's turn, the user's, the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_OFF = 5

# Rounds of pair replacement, new symbols in each at most, and how often a pair stands compared with the most frequent one.
ROUNDS, ROUND_RULES, MIN_SHARE = 4, 32, 1 / 50
FIRST_RULE = 0x100

# A rope is a text or a pair of ropes; a matrix has (cost, rope) by the states before and after.
Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def letters(rope: Rope) -> str:
    parts, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            waiting += part[::-1]
    return "".join(parts)


def cheaper(one: tuple[int, Rope], other: tuple[int, Rope] | None) -> bool:
    """Whether edits cost less than others, or as much and come first in the alphabet.

    Edits of the same turns that begin alike and cost the same are equally long, so more edits behind them don't change
    their order.
    """
    return other is None or one[0] < other[0] or one[0] == other[0] and letters(one[1]) < letters(other[1])


def product(left: Matrix, right: Matrix) -> Matrix:
    """The cheapest edits of two stretches of turns, one after the other."""
    found: Matrix = {}
    for (before, middle), (cost, rope) in left.items():
        for (start, after), (more, behind) in right.items():
            if start == middle and cheaper(both := (cost + more, (rope, behind) if rope and behind else rope or behind), found.get((before, after))):
                found[before, after] = both
    return found


def next_state(state: int) -> int:
    """The state after a user's or assistant's turn, whichever may follow."""
    return ASSISTANT if state == USER else USER


def insertions() -> Matrix:
    """No, one or two inserted turns; more are never needed."""
    found: Matrix = {(state, state): (0, "") for state in range(4)}
    for state in range(4):
        after = next_state(state)
        found[state, after] = COSTS["I"], "I"
        if state in (START, SYSTEM):
            found[state, next_state(after)] = 2 * COSTS["I"], "II"
    return found


def kept_state(role: str, state: int) -> int | None:
    """The state after a turn of this role in this one; None if it may not follow."""
    if role == "s":
        return SYSTEM if state == START else None
    return next_state(state) if role == "ua"[next_state(state) == ASSISTANT] else None


def turn_matrix(symbol: str) -> Matrix:
    """Insertions and then one edit of a turn."""
    fault = next(fault for fault, symbols in SYMBOLS.items() if symbol in symbols)
    found: Matrix = {(state, state): (COSTS["D"], "D") for state in range(4)}
    if fault in ("", "truncated"):
        more = CUT_OFF if fault else 0
        for state in range(4):
            found[state, next_state(state)] = COSTS["R"] + more, "R"
        for state in range(4):
            if (after := kept_state(symbol.translate(TO_ROLES), state)) is not None:
                found[state, after] = COSTS["K"] + more, "K"
    return product(insertions(), found)


class Grammar:
    """Rules for frequent pairs of symbols, each with its matrix."""

    def __init__(self, rules: list[str]):
        """Each rule is the pair that the next new symbol stands for."""
        self.rules = rules
        self.matrices = {symbol: turn_matrix(symbol) for symbols in SYMBOLS.values() for symbol in symbols}
        for number, (left, right) in enumerate(rules):
            self.matrices[chr(FIRST_RULE + number)] = product(self.matrices[left], self.matrices[right])
        self.matrix = lru_cache(maxsize=20_000)(self._matrix)

    def shorten(self, symbols: str) -> str:
        for number, pair in enumerate(self.rules):
            symbols = symbols.replace(pair, chr(FIRST_RULE + number))
        return symbols

    def _matrix(self, symbols: str) -> Matrix:
        """The matrix of shortened symbols, from those of their halves, which conversations share."""
        if len(symbols) == 1:
            return self.matrices[symbols]
        half = len(symbols) // 2
        return product(self.matrix(symbols[:half]), self.matrix(symbols[half:]))


@lru_cache(maxsize=2)
def grammar(rules: tuple[str, ...]) -> Grammar:
    return Grammar(list(rules))


def learn_rules(segments: DataFrame) -> tuple[str, ...]:
    """Rules for the most frequent pairs of symbols in all segments, found in rounds; what is collected has a fixed bound."""
    rules: list[str] = []
    for _ in range(ROUNDS):
        known = tuple(rules)

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter[str] = Counter()
            for batch in batches:
                for symbols in map(grammar(known).shorten, batch.column(0).to_pylist()):
                    counts.update(map(str.__add__, symbols, symbols[1:]))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["pair", "n"])

        pairs = segments.select("symbols").mapInArrow(count_pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        often = pairs.filter("n > 1").orderBy(F.desc("n"), "pair").limit(ROUND_RULES).collect()
        rules += [row.pair for row in often if row.n >= MIN_SHARE * often[0].n]
        if not often:
            break
    return tuple(rules)


def matched(left: DataFrame, right: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
    """Join rows with equal values in these columns, where NULL equals NULL; the columns stay once."""
    others = [f"{column}_of_match" for column in columns]
    equal = [F.col(column).eqNullSafe(F.col(other)) for column, other in zip(columns, others)]
    return left.join(right.withColumnsRenamed(dict(zip(columns, others))), reduce(Column.__and__, equal), how).drop(*others)


def content_key(role: Column, text: Column) -> Column:
    """16 bytes that tell turns with the same role and text from others."""
    return F.unhex(F.md5(F.concat_ws("\0", F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))))


def turn_segments(turns: DataFrame) -> DataFrame:
    """One row per conversation and range of turn numbers: its turns in order, as symbols and as keys of their content.

    Equal turns with the same number are counted before they meet, so that their number doesn't matter.
    """
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    initial = F.substring("role", 1, 1)
    slim = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        content_key(F.col("role"), F.col("text")).alias("key"),
        F.when(initial.isin(*"sua"), initial).otherwise("x").alias("role"),
        F.when(trimmed == "", "blank").when(F.substring(trimmed, -1, 1).isin(SENTENCE_ENDS), "").otherwise("truncated").alias("fault"),
    )
    counted = slim.groupBy("conv_id", "turn", "key", "role", "fault").agg(F.count("*").alias("copies"))
    # A missing number comes before all others.
    counted = counted.withColumn("place", F.struct(F.col("turn").isNotNull().alias("given"), "turn"))
    firsts = counted.groupBy("conv_id", "key").agg(F.min("place").alias("first"), F.count("*").alias("places")).filter("places > 1")
    marked = matched(counted, firsts, "conv_id", "key", how="left").withColumn("again", F.coalesce(F.col("first") < F.col("place"), F.lit(False)))

    def symbol(fault: Column) -> Column:
        """The letter of a role within those of a fault."""
        letters_of = F.create_map(*(F.lit(part) for pair in SYMBOLS.items() for part in pair))[fault]
        return F.substring(letters_of, F.translate("role", ROLES, "1234").cast("int"), F.lit(1))

    blank = F.col("fault") == "blank"
    first = symbol(F.when(blank | ~F.col("again"), F.col("fault")).otherwise("duplicate"))
    later = F.repeat(symbol(F.when(blank, "blank").otherwise("duplicate")), (F.col("copies") - 1).cast("int"))
    rows = marked.select("conv_id", F.coalesce(F.expr(f"turn div {SEGMENT_TURNS}"), F.lit(NO_SEGMENT)).alias("segment"), F.struct("place", "key", F.concat(first, later).alias("symbols")).alias("row"))
    grouped = rows.groupBy("conv_id", "segment").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    numbers = F.array_compact(F.transform("rows", lambda row: row["place"]["turn"]))
    return grouped.select(
        "conv_id",
        "segment",
        F.array_join(F.transform("rows", lambda row: row["symbols"]), "").alias("symbols"),
        F.flatten(F.transform("rows", lambda row: F.array_repeat(row["key"], F.length(row["symbols"])))).alias("keys"),
        F.array_min(numbers).alias("lowest"),
        F.array_max(numbers).alias("highest"),
        F.size(F.array_distinct(numbers)).alias("numbers"),
    )


MATRIX = "array<struct<before: int, after: int, cost: long, edits: string>>"
PLAN = "struct<illegal: long, cost: long, audit: string, parts: array<struct<segment: long, state: int, edits: string>>>"


def segment_matrices(segments: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """Add the matrix of each segment's turns."""

    @F.arrow_udf(MATRIX)
    def matrices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = grammar(rules)
        kind = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
        for batch in batches:
            found = [known.matrix(known.shorten(symbols)) for symbols in batch.to_pylist()]
            yield pa.array([[{"before": a, "after": b, "cost": cost, "edits": letters(rope)} for (a, b), (cost, rope) in matrix.items()] for matrix in found], kind)

    return segments.withColumn("matrix", matrices("symbols"))


def cheapest_plan(parts: list[dict]) -> dict:
    """Cost and edits of a whole conversation from the matrices of its segments, in order; the edits also by segment."""
    # The edits of each segment so far, and the state before it, by the state after it.
    best: dict[int, tuple[int, str, tuple]] = {START: (0, "", ())}
    for part in [*parts, None]:
        if part is None:
            matrix = [(before, after, cost, rope) for (before, after), (cost, rope) in insertions().items()]
        else:
            matrix = [(entry["before"], entry["after"], entry["cost"], entry["edits"]) for entry in part["matrix"]]
        found: dict[int, tuple[int, str, tuple]] = {}
        for before, after, cost, edits in matrix:
            if before in best:
                so_far, rope, path = best[before]
                both = so_far + cost, (rope, edits) if rope and edits else rope or edits
                if cheaper(both, found.get(after)):
                    found[after] = (*both, (path, part and part["segment"], before, edits))
        best = found
    cost, rope, path = min((best[state] for state in (START, ASSISTANT) if state in best), key=lambda one: (one[0], letters(one[1])))
    steps = []
    while path:
        path, segment, state, edits = path
        steps.append({"segment": segment, "state": state, "edits": edits})
    last = steps.pop(0)
    if steps:  # turns that are inserted at the end belong to the last segment
        steps[0]["edits"] += last["edits"]
    roles = "".join(part["ends"] for part in parts)
    between = sum(roles[at : at + 2] not in LEGAL_PAIRS for at in range(1, len(roles) - 1, 2))
    return {"illegal": between, "cost": cost, "audit": letters(rope), "parts": steps[::-1]}


def cheapest_plans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    step = pa.struct([("segment", pa.int64()), ("state", pa.int32()), ("edits", pa.string())])
    kind = pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("parts", pa.list_(step))])
    for batch in batches:
        yield pa.array([cheapest_plan(parts) for parts in batch.to_pylist()], kind)


def repair_reports(segments: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """One row per conversation: what is wrong with it, and its cheapest edits."""

    def times(fault: str) -> Column:
        return F.length("symbols") - F.length(F.translate("symbols", SYMBOLS[fault], ""))

    roles = F.translate("symbols", "".join(SYMBOLS.values()), ROLES * 4)
    legal = sum((F.length(roles) - F.length(F.replace(roles, F.lit(pair), F.lit("")))) / 2 for pair in LEGAL_PAIRS)
    ends = F.concat(F.substring(roles, 1, 1), F.substring(roles, -1, 1))
    measured = segment_matrices(segments, rules).select(
        "*", *(times(fault).alias(fault) for fault in ("blank", "duplicate", "truncated")), (F.length(roles) - 1 - legal).cast("long").alias("illegal"), F.struct("segment", ends.alias("ends"), "matrix").alias("part")
    )
    by_conversation = measured.groupBy("conv_id").agg(
        F.coalesce(F.max("highest") - F.min("lowest") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")),
        F.array_sort(F.collect_list("part")).alias("parts"),
    )
    planned = by_conversation.withColumn("plan", F.arrow_udf(cheapest_plans, PLAN)("parts"))
    return planned.select("conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("illegal") + F.col("plan.illegal")).alias("illegal"), "plan.cost", "plan.audit", "plan.parts")


def edited(symbols: str, state: int, edits: str) -> list[tuple[int, str | None]]:
    """The turns that edits leave of a segment: the place of each, -1 for an inserted one, and its role if it gets a new one."""
    left, at = [], 0
    for edit in edits:
        role = None if edit == "K" else "assistant" if state == USER else "user"
        if edit != "D":
            left.append((-1 if edit == "I" else at, role))
            state = SYSTEM if edit == "K" and symbols[at].translate(TO_ROLES) == "s" else next_state(state)
        at += edit != "I"
    return left


def edited_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows for the turns that are left, from (conv_id, segment, symbols, keys, state, edits)."""
    for batch in batches:
        rows, places, keys, roles = [], [], [], []
        columns = (batch[name].to_pylist() for name in ("symbols", "keys", "state", "edits"))
        for row, (symbols, of_turns, state, edits) in enumerate(zip(*columns)):
            for place, (at, role) in enumerate(edited(symbols, state, edits)):
                rows.append(row)
                places.append(place)
                keys.append(None if at < 0 else of_turns[at])
                roles.append(role)
        taken = pa.array(rows, pa.int64())
        columns = [batch["conv_id"].take(taken), batch["segment"].take(taken), pa.array(places, pa.int64()), pa.array(keys, pa.binary()), pa.array(roles, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "segment", "place", "key", "new_role"])


class Repaired(NamedTuple):
    """``reports``: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit, a row per conversation.

    ``turns``: conv_id, segment, place (together the order of a conversation's turns), role and text.
    """

    reports: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repaired:
    """Find what is wrong with conversations, given as rows of conv_id, turn, role and text, and mend them.

    ``gaps`` are the numbers missing between the lowest and the highest turn; ``blank``, ``duplicate`` (the same role and
    text as an earlier turn) and ``truncated`` (no end of a sentence) count turns by their first fault; ``illegal`` counts
    neighbours whose roles cannot follow each other.  ``audit`` has a letter for each edit: Keep, Rerole, Delete, Insert.
    Of edits that cost the same, those that come first in the alphabet are taken.

    Turns without a number come first; turns with the same number follow by a checksum of role and text.  A missing role
    or text counts as an empty one, and a missing conv_id as a conversation of its own.  Other columns are left out.
    """
    spark = turns.sparkSession
    segments = write_and_reload(spark, turn_segments(turns), "turn_segments")
    reports = write_and_reload(spark, repair_reports(segments, learn_rules(segments)), "repair_reports")
    parts = reports.select("conv_id", F.explode("parts").alias("part")).select("conv_id", "part.*")
    planned = matched(segments, parts, "conv_id", "segment").select("conv_id", "segment", "symbols", "keys", "state", "edits")
    id_type = dict(turns.dtypes)["conv_id"]
    left = planned.mapInArrow(edited_segments, f"conv_id {id_type}, segment long, place long, key binary, new_role string")
    contents = turns.select("conv_id", content_key(F.col("role"), F.col("text")).alias("key"), "role", "text")
    # Turns that stay are the first with their content, so one text for each key will do.
    contents = contents.groupBy("conv_id", "key").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    mended = matched(left, contents, "conv_id", "key", how="left").select(
        "conv_id", "segment", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return Repaired(reports.drop("parts"), mended)
