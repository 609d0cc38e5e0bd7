"""Streaming readers with the same columns as the batch tables.

``file_stream`` reads parquet files of a folder (or one file) as they appear,
in file order; ``topic_stream`` reads a Kafka topic list and maps the
connector's columns onto the topic table's (topic, shard, log_offset,
msg_key, msg_value, broker_ts), so every downstream step is shared with the
batch form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab import schema


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system."""
    try:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
        return bool(fs.getFileStatus(jpath).isDirectory())
    except Exception:
        import os

        local = path[len("file:"):] if path.startswith("file:") else path
        return os.path.isdir(local) or not os.path.exists(local)


def file_stream(
    spark: SparkSession, path: str, struct, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of a folder read as a stream, in file order.

    A single file is read by streaming its folder filtered to that name.
    """
    reader = spark.readStream.schema(struct)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if not _is_directory(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent or ".")
    return reader.parquet(path)


def topic_file_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    return file_stream(spark, path, schema.TOPIC_MESSAGES, max_files_per_trigger)


def feed_file_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    return file_stream(spark, path, schema.FEED_POSTS, max_files_per_trigger)


def topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Records of a comma-separated topic list from Kafka (needs the connector).

    Starts at the latest offsets by default; pass ``"earliest"`` to replay.
    Offsets are kept in the query's checkpoint, not committed to the broker.
    """
    names = ",".join(t.strip() for t in topics.split(",") if t.strip())
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", names)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("shard"),
        F.col("offset").alias("log_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
    )
