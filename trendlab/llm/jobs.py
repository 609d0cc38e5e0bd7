"""Jobs over a folder of tables: each applies one operator to the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.llm import (
    filter_audit,
    language_id,
    lexical_search,
    mixing,
    multi_length,
    near_duplicates,
    near_vectors,
    packing,
    quality,
    repeated_text,
    secret_scan,
    toxicity,
)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def vocabulary_file() -> str:
    """The rank file of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def graded_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Expected severity of every document, learned from the labelled ones."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    model = toxicity.learn_severity(docs, table(spark, tables, "labels"))
    return toxicity.with_severity(docs, model).select("doc_id", "severity", "toxic")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1024."""
    return packing.pack_documents(table(spark, tables, "documents"), packing.read_vocabulary(vocabulary_file()))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.language_report(table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return repeated_text.repeat_report(table(spark, tables, "documents"))


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings that point the same way."""
    return near_vectors.near_vector_groups(table(spark, tables, "embeddings"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How much the mix takes of every document."""
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.repetitions(table(spark, tables, "documents")).select("doc_id", "size", "source_size", "target", taken, "copies")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.quality_report(table(spark, tables, "documents"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of nearly equal documents."""
    return near_duplicates.near_duplicate_groups(table(spark, tables, "documents"))


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_scan.secret_report(table(spark, tables, "documents"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each quality filter removes per source, in every order of application."""
    return filter_audit.audit(filter_audit.filter_failures(table(spark, tables, "documents"), table(spark, tables, "labels")))


def documents_by_length(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of several lengths."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as definition:
        pieces = multi_length.pack_by_length(table(spark, tables, "documents"), definition.read())
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select(
        "doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step"
    )


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.best_matches(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
