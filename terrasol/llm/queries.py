"""Jobs over the tables of a folder: each applies one operator to a whole table and returns a digest of its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasol.llm import bpe, conversations, exact, lexicon, lines, mixing, neardup, ngrams, passages, periods, quality, secrets, urls
from terrasol.plans.common import open_tables

URL_RULES = [
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
]
BASE_SECRETS = ("assign", "access", "hex")


def rank_file() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded and decoded again: number of ids, and digests of the ids and the decoded bytes."""
    docs = open_tables(spark, base).documents.select("doc_id", "text")
    coded = bpe.decode_ids(bpe.encode_texts(docs, rank_file()), rank_file())
    return coded.select(
        "doc_id", bpe.token_count().alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def lexicon_token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded with a lexicon of its most frequent words and decoded again: digests of ids and text."""
    docs = open_tables(spark, base).documents.select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = lexicon.decode_ids(lexicon.encode_texts(docs, path), path)
    ids = F.col("token_ids")
    return coded.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"), F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def spans_of(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and their positions in the text."""
    found = secrets.scan_secrets(open_tables(spark, base).documents.select("doc_id", "text"))
    spans = F.col("secrets")
    counts = [F.size(spans_of(spans, kind)).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS]
    base_spans = span_list(spans_of(spans, *BASE_SECRETS))
    return found.select("doc_id", *counts[:3], F.sha2(base_spans, 256).alias("base_sha256"), span_list(spans).alias("spans"), *counts[3:])


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id that links of up to three bits lead to."""
    found = neardup.near_duplicates(open_tables(spark, base).documents)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    docs = open_tables(spark, base).documents.select("doc_id", "source", "text")
    mix = mixing.mix_report(docs, mixing.repeating_weights(docs, [5.0, 2.0, 1.0]))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def fold(doc_id: Column) -> Column:
    """One of five folds by a checksum of the id; NULL for documents without an id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def passage_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, from labels of four of five folds."""
    tables = open_tables(spark, base)
    docs = tables.documents.select("doc_id", "text")
    model = passages.train(docs, tables.labels.filter(fold(F.col("doc_id")) != 0))
    held_out = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), passages.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def language_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log probabilities of every document, by models learnt from four of five folds."""
    docs = open_tables(spark, base).documents
    held_out = F.coalesce(fold(F.col("doc_id")) == 1, F.lit(False))
    scored = ngrams.score_texts(docs, ~held_out)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document the one that stays of all documents with the same text, white space aside."""
    groups = exact.exact_groups(open_tables(spark, base).documents)
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that ten documents or more share: line counts and a digest of what is left."""
    left = lines.drop_repeated_lines(open_tables(spark, base).documents.select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The rule that decides on every page's URL, and the verdict."""
    return urls.judge_urls(open_tables(spark, base).pages.select("page_id", "url"), URL_RULES).drop("url")


def quality_ledger(spark: SparkSession, base: str) -> DataFrame:
    """What was measured of every document, its failure bits, and the verdicts of two policies."""
    found = quality.rule_ledger(open_tables(spark, base).documents.select("doc_id", "text"))
    ledger = F.col("ledger")
    measured = [F.col(f"ledger.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return found.select(
        "doc_id",
        *measured,
        (~quality.passes(ledger, quality.LENGTH_AND_REPETITION)).alias("base_failed"),
        quality.passes(ledger, quality.WEB_TEXT).alias("kept"),
        "ledger.failures",
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For each document its periodic runs, the strongest of them, and the text without their repeats as digests."""
    found = periods.collapse_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.*").withColumn("best", periods.strongest_run("runs"))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def conversation_repairs(turns: DataFrame, conversation_ids: DataFrame) -> DataFrame:
    """What is wrong with each of the conversations, the cheapest edits that mend it, and a digest of what they leave."""
    reports, mended = conversations.repair_conversations(turns)
    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), "text")
    ordered = F.array_sort(F.collect_list(F.struct("segment", "place", line.alias("line"))))
    texts = mended.groupBy("conv_id").agg(F.array_join(F.transform(ordered, lambda turn: turn["line"]), "\n").alias("repaired"))
    digests = texts.select("conv_id", F.sha2("repaired", 256).alias("sha256"))
    asked = conversation_ids.select("conv_id").distinct()
    found = conversations.matched(conversations.matched(asked, reports, "conv_id", how="left"), digests, "conv_id", how="left")
    counts = (F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
