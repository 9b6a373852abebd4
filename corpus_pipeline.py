"""From raw documents to token ids: the stages of a training corpus, each one operator on the table before it.

Every stage takes (spark, docs, base) and returns a table; ``run`` writes it to shared storage and hands it
to the next one, so that a lost executor or a stopped job costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasol.llm import bpe, lines, mixing, neardup, quality
from terrasol.llm.queries import rank_file
from terrasol.plans.common import open_tables, write_and_reload

# Sources weigh so much in turn, in the order of their names.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that fail a rule of the web text policy."""
    return quality.apply_policy(docs, quality.WEB_TEXT)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave lines that ten documents or more have only in the first of them; documents without any other line go."""
    own = {name: f"{name} of the document" for name in ("n_lines", "n_dropped") if name in docs.columns}
    left = lines.drop_repeated_lines(docs.withColumnsRenamed(own), min_docs=10, first_by="doc_id").filter("n_dropped < n_lines")
    left = left.drop("n_lines", "n_dropped").withColumnsRenamed({renamed: name for name, renamed in own.items()})
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group that near-equal texts link."""
    return neardup.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take documents as often as the weights of the sources ask for: not at all, or up to three times."""
    return mixing.mix_sources(docs, mixing.repeating_weights(docs, SOURCE_WEIGHTS))


def encode_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add token_ids (packed 32-bit integers) and their number."""
    return bpe.encode_texts(docs, rank_file(), remembered=50_000).withColumn("n_tokens", bpe.token_count())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages on the documents of a folder of tables."""
    docs = open_tables(spark, base).documents
    for name, stage in STAGES:
        docs = write_and_reload(spark, stage(spark, docs, base), f"corpus/{name.replace(' ', '_')}")
    return docs
