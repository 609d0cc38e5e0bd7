"""Reports over tag observations and kept messages, and detection quality.

All are hash aggregates keyed by hour or tag; counts of distinct records
rely on records being distinct already (copies are removed upstream), so
they are plain counts rather than exact-distinct aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlab.functions import text as T
from trendlab.schema import RECORD_KEY


def tag_sentiment_summary(observations: DataFrame) -> DataFrame:
    """Per normalised hashtag: mentions, distinct messages, mean sentiment, countries.

    A tag written twice in one message is two mentions of one message. One
    pass: observations are first summed per (hashtag, record) (a record has
    one country), then per hashtag, with a single distinct count.
    """
    per_msg = observations.groupBy("hashtag", *RECORD_KEY, "country").agg(
        F.count(F.lit(1)).alias("_m"), F.sum("sentiment").alias("_s")
    )
    return per_msg.groupBy("hashtag").agg(
        F.sum("_m").alias("mentions"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("_s") / F.sum("_m")).alias("mean_sentiment"),
        F.count_distinct("country").alias("countries"),
    )


def hashtag_sentiment_timeline(observations: DataFrame) -> DataFrame:
    """Per hour and hashtag: mentions, mean sentiment, share with sentiment > 2."""
    return observations.groupBy(T.hour_start("ts").alias("hour_start"), "hashtag").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.avg("sentiment").alias("mean_sentiment"),
        F.avg(F.when(F.col("sentiment") > 2.0, 1.0).otherwise(0.0)).alias("positive_share"),
    )


def sentiment_distribution(scored_messages: DataFrame) -> DataFrame:
    """Per hour and sentiment label: number of kept messages."""
    return scored_messages.groupBy(
        T.hour_start("ts").alias("hour_start"), "sentiment_type"
    ).agg(F.count(F.lit(1)).alias("messages"))


def country_message_counts(facts: DataFrame) -> DataFrame:
    """Per hour and country: kept messages, tag observations, distinct hashtags.

    ``facts`` has one row per distinct kept message with its ``tags`` array.
    One pass: tags are exploded keeping tagless messages (one row with no
    tag); the first row of each message counts it.
    """
    rows = facts.select(
        T.hour_start("ts").alias("hour_start"),
        "country",
        F.posexplode_outer("tags.hashtag").alias("_pos", "hashtag"),
    )
    return rows.groupBy("hour_start", "country").agg(
        F.count(F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), 1)).alias("messages"),
        F.count("hashtag").alias("observations"),
        F.count_distinct("hashtag").alias("hashtags"),
    )


def hourly_rejections(rejected_with_ts: DataFrame) -> DataFrame:
    """Rejected records per hour of broker time and reason (null times group as null)."""
    return rejected_with_ts.groupBy(T.hour_start("ts").alias("hour_start"), "reason").agg(
        F.count(F.lit(1)).alias("records")
    )


def detection_quality(detected: DataFrame, actual: DataFrame) -> DataFrame:
    """Precision, recall and F1 of detected cells against labelled ones.

    Both inputs have columns (timestamp, hashtag, country); repeats count
    once. A full outer join on the triple marks each cell as detected,
    actual or both; the counts are one global aggregate. A zero denominator
    gives 0.0.
    """
    key = ["timestamp", "hashtag", "country"]
    d = detected.select(*key).distinct().withColumn("_d", F.lit(1))
    a = actual.select(*key).distinct().withColumn("_a", F.lit(1))
    j = d.join(a, key, "full_outer")
    counts = j.agg(
        F.count("_d").alias("detected"),
        F.count("_a").alias("actual"),
        F.count(F.when(F.col("_d").isNotNull() & F.col("_a").isNotNull(), 1)).alias("matched"),
    )
    p = F.when(F.col("detected") > 0, F.col("matched") / F.col("detected")).otherwise(0.0)
    r = F.when(F.col("actual") > 0, F.col("matched") / F.col("actual")).otherwise(0.0)
    with_pr = counts.select("detected", "actual", "matched", p.alias("precision"), r.alias("recall"))
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(0.0)
    return with_pr.withColumn("f1", f1)
