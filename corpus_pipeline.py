"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns token pieces, ids included,
with their places in the sequences: sorted by ``offset``, the pieces of a
``sequence_id`` are one training sequence. Every stage's result is a Parquet table in the
shared checkpoint folder, so that a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.llm import jobs, language_id, mixing, near_duplicates, packing, secret_scan
from trendlab.llm.storage import stored


def in_known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with letters in their text. A missing ``lang`` is filled in if there are labelled documents to learn from."""
    model = language_id.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # All other columns travel as one, whatever their names.
    others = F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row")
    told = language_id.predict_languages(docs.select("text", others), model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return told.select(*({"text": F.col("text"), "lang": lang}.get(c, F.col("row")[c].alias(c)) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their secrets masked."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or thinned to the target weights of their sources."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents in pieces, with their places in sequences of 1024."""
    return packing.pack_documents(docs, packing.read_vocabulary(jobs.vocabulary_file()), with_ids=True)


STAGES = [
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
