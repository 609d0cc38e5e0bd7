"""The ingest job: feed posts to published key/value messages, with a report.

Reads the feed with its declared schema, keeps English posts that mention a
tracked keyword (from the keyword table or a comma-separated parameter) and
carry a hashtag entity, writes them as key/value messages to a folder (or a
Kafka topic), and reports how many were sent and the hourly send rate.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.operators import ingest as I
from trendlab.sources import tables


@dataclass
class IngestReport:
    messages_sent: int
    send_rate: DataFrame


def run_ingest_job(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    keywords: str | None = None,
    keywords_path: str | None = None,
    lang: str = "en",
    bootstrap_servers: str | None = None,
    topic: str | None = None,
) -> IngestReport:
    """Publish qualifying posts; ``keywords`` (comma list) or ``keywords_path`` (table).

    Messages go to ``output_path`` as parquet, or to Kafka ``topic`` when
    ``bootstrap_servers`` is given. The qualifying posts are written once
    to a new folder ``output_path/run=<id>``, beside those of earlier runs,
    and the report is computed from what this run wrote.
    """
    if keywords is None and keywords_path is None:
        raise ValueError("give keywords or keywords_path")
    posts = tables.read_feed_posts(spark, feed_path)
    kw = keywords if keywords is not None else tables.read_track_keywords(spark, keywords_path)
    qualifying = I.qualifying_posts(posts, kw, lang)
    run_path = f"{output_path}/run={uuid.uuid4().hex}"
    qualifying.write.parquet(run_path)
    written = spark.read.parquet(run_path)
    if bootstrap_servers and topic:
        I.write_to_topic(written, bootstrap_servers, topic)
    sent = written.agg(F.count(F.lit(1))).first()[0]
    return IngestReport(messages_sent=sent, send_rate=I.send_rate(written))
