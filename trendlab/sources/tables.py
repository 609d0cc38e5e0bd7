"""Batch readers for the job's tables, each with its declared schema.

Every reader takes a path (a file or a folder of parquet files); the helper
``table_path`` builds the conventional ``<folder>/<name>.parquet`` path.
Reading only what a query selects is left to Catalyst: the scans below are
plain ``spark.read`` calls, so column pruning and filter pushdown reach the
parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlab import schema


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder that holds one parquet file per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, struct) -> DataFrame:
    return spark.read.schema(struct).parquet(path)


def read_feed_posts(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schema.FEED_POSTS)


def read_topic_messages(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schema.TOPIC_MESSAGES)


def read_track_keywords(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schema.TRACK_KEYWORDS)


def read_sentiment_lexicon(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schema.SENTIMENT_LEXICON)


def read_tag_pairs(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schema.TAG_PAIRS)


def read_emerging_labels(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schema.EMERGING_LABELS)


def read_labelled_sentences(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, schema.LABELLED_SENTENCES)


def spread_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition a scan by ``keys`` when it has fewer splits than cores.

    A file of one large row group is read by one task, which would then do
    all per-record text work alone. Below the session's default parallelism
    the scan is repartitioned by the record key; removing copies of a record
    later groups by a superset of that key, so it reuses this partitioning
    instead of shuffling again. Inputs with enough splits are left as read.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) keep the scan as read.
        return df
    if splits < target:
        return df.repartition(target, *keys)
    return df


class Tables:
    """The job's tables in one folder, read lazily by name.

    The two large tables are spread by record key when their files give too
    few splits (see ``spread_by_key``).
    """

    def __init__(self, spark: SparkSession, tables_dir: str, spread: bool = True):
        self.spark = spark
        self.tables_dir = tables_dir
        self.spread = spread

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def feed_posts(self) -> DataFrame:
        df = read_feed_posts(self.spark, self.path("feed_posts"))
        return spread_by_key(df, ["post_id"]) if self.spread else df

    def topic_messages(self) -> DataFrame:
        df = read_topic_messages(self.spark, self.path("topic_messages"))
        return spread_by_key(df, ["topic", "shard", "log_offset"]) if self.spread else df

    def track_keywords(self) -> DataFrame:
        return read_track_keywords(self.spark, self.path("track_keywords"))

    def sentiment_lexicon(self) -> DataFrame:
        return read_sentiment_lexicon(self.spark, self.path("sentiment_lexicon"))

    def tag_pairs(self) -> DataFrame:
        return read_tag_pairs(self.spark, self.path("tag_pairs"))

    def emerging_labels(self) -> DataFrame:
        return read_emerging_labels(self.spark, self.path("emerging_labels"))

    def labelled_sentences(self) -> DataFrame:
        return read_labelled_sentences(self.spark, self.path("labelled_sentences"))
