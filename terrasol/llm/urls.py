"""Allow and block rules for URLs, matched by a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The rules are sent to every worker; more than this many are refused.
MAX_RULES = 1_000_000


class Rule(NamedTuple):
    """A verdict ('allow' or 'block') for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


class Node:
    __slots__ = ("labels", "segments", "ends")

    def __init__(self):
        self.labels: dict[str, Node] = {}
        self.segments: dict[str, Node] = {}
        self.ends: dict[str, Rule] = {}  # rules that end here, by the start of the next segment that they ask for


class RuleTrie:
    """Longest match first: the longest host, then the longest path; of two rules for the same place, block wins."""

    def __init__(self, rules: Iterable[Rule]):
        self.root = Node()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.labels.setdefault(label, Node())
            *segments, start = rule.path.split("/")
            for segment in segments:
                node = node.segments.setdefault(segment, Node())
            if start not in node.ends or rule.verdict == "block":
                node.ends[start] = rule

    def match(self, host: str, path: str) -> Rule | None:
        node, hosts = self.root, []
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            hosts.append(node)
        segments = path.split("/")
        for node in reversed(hosts):
            best = None
            for segment in segments:
                fits = [start for start in node.ends if segment.startswith(start)]
                if fits:
                    best = node.ends[max(fits, key=len)]
                node = node.segments.get(segment)
                if node is None:
                    break
            if best:
                return best
        return None


def url_host(url: Column) -> Column:
    """What stands between the first '://' and the next '/', '?' or '#', with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to '?' or '#'; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule (NULL where none fits) and verdict (``default`` where none fits).

    NULL, empty and malformed URLs have an empty host and path, which no rule fits.  The rules are the
    only data sent to the workers, at most MAX_RULES of them.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be sent to the workers")
    trie = pages.sparkSession.sparkContext.broadcast([tuple(rule) for rule in rules])

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def judged(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        match = RuleTrie(Rule(*rule) for rule in trie.value).match
        for hosts, paths in batches:
            found = [match(host, path) for host, path in zip(hosts.to_pylist(), paths.to_pylist())]
            names = pa.array([rule and rule.name for rule in found], pa.string())
            verdicts = pa.array([rule.verdict if rule else default for rule in found], pa.string())
            yield pa.StructArray.from_arrays([names, verdicts], ["rule", "verdict"])

    parts = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).withColumn("verdict", judged("host", "path"))
    return parts.withColumns({"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")})
