"""Quality rules over whole texts, kept as a ledger.

Every rule is evaluated once per document.  The ledger holds what was measured and one failure bit per
rule, so that policies (named, versioned sets of rules) can be applied, compared and taken apart later
without reading a text again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasol.llm.batches import bound_batches
from terrasol.llm.words import in_repeated_window, word_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5

MEASURES = {
    "n_words": "words between white space",
    "word_chars": "code points in words",
    "n_symbols": "characters that are one of SYMBOLS",
    "n_upper": "letters A-Z",
    "n_letters": "letters A-Z and a-z",
    "n_shouts": "exclamation marks",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of five words that the text has twice or more",
}

# Each rule: its name and when a document fails it, from its measures.  The position is the failure bit: add new
# rules at the end.
RULES = [
    ("too_short", lambda m: m["n_words"] < 10),
    ("repeated_windows", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
    ("symbols", lambda m: m["n_symbols"] > 0.3 * m["n_words"]),
    ("capitals", lambda m: (m["n_upper"] > 0.5 * m["n_letters"]) & (m["n_letters"] > 20)),
    ("shouting", lambda m: m["n_shouts"] > 0.3 * m["n_words"]),
    ("long_words", lambda m: m["word_chars"] > 30 * m["n_words"]),
    ("repeated_lines", lambda m: m["n_dup_lines"] > 0.1 * m["n_words"]),
]


@dataclass(frozen=True)
class Policy:
    """A document passes if it fails none of the named rules."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {name: 1 << bit for bit, (name, _) in enumerate(RULES)}
        return sum(bits[rule] for rule in set(self.rules))


LENGTH_AND_REPETITION = Policy("length and repetition", 1, ("too_short", "repeated_windows"))
WEB_TEXT = Policy("web text", 1, tuple(name for name, _ in RULES))


def repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if not line.isspace() and line]
    return len(lines) - len(set(lines))


def measure(text: bytes) -> tuple[int, ...]:
    """The values of MEASURES, in their order."""
    words = text.split()
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper = int(counts[65:91].sum())
    letters = upper + int(counts[97:123].sum())
    points = len(text) - int(counts[128:192].sum())
    blanks = int(counts[9:14].sum() + counts[32])
    symbols = int(counts[list(SYMBOLS)].sum())
    repeats = int(in_repeated_window(word_hashes(words), WINDOW_WORDS).sum())
    return len(words), points - blanks, symbols, upper, letters, int(counts[33]), repeated_lines(text), repeats


def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows = np.array([measure(text.as_py() or b"") for text in texts.cast(pa.binary())], np.int64).reshape(-1, len(MEASURES))
        yield pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], list(MEASURES))


def rule_ledger(docs: DataFrame, text: str = "text", into: str = "ledger") -> DataFrame:
    """Add a struct of all measures and ``failures``, with bit k set if the document fails rule k.

    NULL and empty texts have no words; all their measures are 0.  A column named ``into`` is replaced.
    """
    bound_batches(docs.sparkSession)
    measured = docs.withColumn(into, F.arrow_udf(measures, "struct<" + ", ".join(f"{name}: bigint" for name in MEASURES) + ">")(F.col(text)))
    found = F.col(into)
    failures = reduce(Column.bitwiseOR, (fails(found).cast("long") * F.lit(1 << bit) for bit, (_, fails) in enumerate(RULES)))
    return measured.withColumn(into, found.withField("failures", failures))


def failed_rules(ledger: Column, policy: Policy) -> Column:
    """Failure bits of the rules of a policy; 0 if the document passes."""
    return ledger["failures"].bitwiseAND(F.lit(policy.mask).cast("long"))


def passes(ledger: Column, policy: Policy) -> Column:
    return failed_rules(ledger, policy) == 0


def apply_policy(docs: DataFrame, policy: Policy = WEB_TEXT, text: str = "text") -> DataFrame:
    """The documents that pass, with their own columns only."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"), F.col(text).alias("text")).transform(rule_ledger).filter(passes(F.col("ledger"), policy)).select("doc.*")


def ablation(ledgers: DataFrame, policy: Policy, ledger: str = "ledger") -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that would pass without it."""
    failed = failed_rules(F.col(ledger), policy)
    counts = [
        F.struct(F.lit(name).alias("rule"), F.count_if(failed.bitwiseAND(F.lit(1 << bit)) != 0).alias("n_failed"), F.count_if(failed == 1 << bit).alias("n_only_this"))
        for bit, (name, _) in enumerate(RULES)
        if name in policy.rules
    ]
    return ledgers.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
