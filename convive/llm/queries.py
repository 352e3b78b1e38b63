"""Corpus jobs of ``(spark, data_folder)`` over the tables documents, labels,
pages, embeddings, scan_findings and finding_verdicts
(``<data_folder>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convive.llm import (divergence, languages, mixing, near_duplicates, neighbours, packing, quality_rules,
                         secrets, sharding, site_quality, token_files, url_templates, verdicts)
from convive.llm.tokens import tokenizer_file
from convive.session import materialize, scratch_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    return mixing.mix_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and describes what they hold."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), path,
                                  tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path, with_ids=False)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of each document along a curve through its metadata."""
    return sharding.shard_documents(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang", "curve_at")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and offset of each piece of each document."""
    return packing.pack_documents(read(spark, data_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts, and whether the base and the learned rules keep it."""
    return quality_rules.judge_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def judge_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality from its text, its source and its language there."""
    return site_quality.judge_sites(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"),
                                    host="source", path="lang")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def labelled_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes what people said about findings of a secret scan as labels, parted
    for training and for measuring a filter of false alarms."""
    return materialize(verdicts.label_findings(
        read(spark, data_dir, "scan_findings"), read(spark, data_dir, "finding_verdicts")), "labelled-findings")


def known_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled findings that secret scans learn from."""
    return verdicts.as_examples(labelled_findings(spark, data_dir).where("part = 'train'"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold secrets."""
    return secrets.scan_secrets(read(spark, data_dir, "documents"), known_secrets(spark, data_dir))


#: Which hosts and paths to take or leave, whatever their pages hold.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each page, by rule or by what pages of its path template hold."""
    pages = url_templates.label_pages(read(spark, data_dir, "pages"))
    return url_templates.judge_urls(pages, URL_RULES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model that never saw a quarter of them."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = languages.learn_languages(docs.where(~held_out))
    return (languages.label_languages(docs, model, with_spans=False)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each language's sources differ, and the terms typical of each."""
    return divergence.source_divergence(read(spark, data_dir, "documents"))
