"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``; its result is written as Parquet
and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from convive.llm import mixing, near_duplicates, packing, quality_rules, secrets
from convive.llm.queries import known_secrets, read
from convive.llm.tokens import tokenizer_file
from convive.session import materialize, scratch_tables


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the base or the learned quality rules reject."""
    return quality_rules.good_documents(docs, read(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.distinct_documents(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return secrets.redact_secrets(docs, known_secrets(spark, data_dir))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources come near their weights."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of up to 1024 tokens."""
    return packing.sequences(packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_copies),
    ("secret scan", hide_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``.  Each stage's scratch tables are
    deleted once its result is written."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        with scratch_tables(spark):
            docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"), lasting=True)
    return docs
