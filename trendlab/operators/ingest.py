"""Ingest side: feed posts to keyed wire messages, and reports on the feed.

A post is published when it is in English, mentions a tracked keyword and
carries a hashtag entity; it is sent as ``key = post id`` and
``value = location + ' /TLOC/ ' + text``. Posts delivered twice are exact
copies of one post id; every filter runs before copies are removed, so the
shuffle that removes them only carries the posts that survive.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlab.functions import text as T

# Keyword lists up to this size are matched inside each row against a literal array.
MAX_INLINE_KEYWORDS = 5_000
# Lists up to this size (some tens of MB) go to every worker as one search automaton;
# larger ones use an exact substring join (see ``_match_by_join``).
MAX_AUTOMATON_KEYWORDS = 1_000_000


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post id; copies of a post are exact copies."""
    return posts.distinct()


def language_filter(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Posts whose language code equals ``lang`` exactly; null never qualifies."""
    return distinct_posts(
        posts.filter(F.col("lang") == lang).select("post_id", "created_at", "lang", "text")
    )


def tagged_posts(posts: DataFrame) -> DataFrame:
    """Posts with at least one hashtag entity, with their entity count."""
    return distinct_posts(
        posts.filter(F.size("hashtags") > 0).select(
            "post_id", F.size("hashtags").cast("int").alias("n_tags")
        )
    )


def default_location(posts: DataFrame) -> DataFrame:
    return distinct_posts(
        posts.select("post_id", T.default_location("user_location").alias("location"))
    )


def encode_messages(posts: DataFrame) -> DataFrame:
    """Every post as a keyed wire message, no filter."""
    return distinct_posts(
        posts.select(
            "post_id",
            F.col("post_id").cast("string").alias("key"),
            T.encode_message(T.default_location("user_location"), F.col("text")).alias("value"),
        )
    )


def normalized_keywords(keywords: DataFrame) -> DataFrame:
    """Distinct tracked keywords: stripped of blanks, lower-cased, empty ones dropped."""
    kw = F.lower(T.strip_control("keyword"))
    return keywords.select(kw.alias("keyword")).filter(F.col("keyword") != "").distinct()


def parse_keywords(keywords: str) -> list[str]:
    """Keywords from a comma-separated parameter, normalised as the table's."""
    out = {k.strip(" \t\n\r\x0b\x0c").lower() for k in keywords.split(",")}
    return sorted((k for k in out if k), key=lambda s: s.encode("utf-8"))


def with_matched_keywords(
    posts: DataFrame, keywords: DataFrame | str, text_col: str = "text"
) -> DataFrame:
    """Adds ``matched``: the distinct keywords found in the lower-cased text, ascending.

    A keyword matches when it is a substring of the lower-cased text. The
    keyword list is size-checked: small lists become a literal array tested
    inside each row, larger ones an automaton that finds all keywords in one
    pass over the text; both without a shuffle. Only huge lists use a join.
    """
    if isinstance(keywords, str):
        values = parse_keywords(keywords)
    else:
        kw = normalized_keywords(keywords)
        # At most one row more than a form takes reaches the driver: enough to decide.
        head = kw.limit(MAX_INLINE_KEYWORDS + 1).collect()
        if len(head) > MAX_INLINE_KEYWORDS:
            head = kw.limit(MAX_AUTOMATON_KEYWORDS + 1).collect()
            if len(head) > MAX_AUTOMATON_KEYWORDS:
                return _match_by_join(posts, kw, text_col)
        values = sorted((r["keyword"] for r in head), key=lambda s: s.encode("utf-8"))
    if len(values) > MAX_INLINE_KEYWORDS:
        return posts.withColumn("matched", _match_by_automaton(values)(F.lower(F.col(text_col))))
    lowered = posts.withColumn("_lower_text", F.lower(F.col(text_col)))
    if values:
        arr: Column = F.array(*[F.lit(v) for v in values])
        matched = F.filter(arr, lambda k: F.col("_lower_text").contains(k))
    else:
        matched = F.array().cast("array<string>")
    return lowered.withColumn("matched", matched).drop("_lower_text")


def _match_by_automaton(keywords: list[str]):
    """A UDF giving the keywords that occur in a text, in the order of the list.

    The work per text does not grow with the list. The automaton is built once
    per task from the keywords that travel with it.
    """

    @F.pandas_udf("array<string>")
    def matched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for place, keyword in enumerate(keywords):
            automaton.add_word(keyword, place)
        automaton.make_automaton()
        for texts in batches:
            found = (sorted({place for _, place in automaton.iter(text)}) if text else [] for text in texts)
            yield pd.Series([[keywords[place] for place in places] for places in found], dtype=object)

    return matched


def _match_by_join(posts: DataFrame, kw: DataFrame, text_col: str) -> DataFrame:
    """Exact keyword matching for large keyword lists.

    For every distinct keyword length L, each text yields its substrings of
    length L; these join the keywords on equality. Cost grows with text
    length times the number of distinct lengths, not with the list size.
    """
    lengths = sorted(r[0] for r in kw.select(F.char_length("keyword")).distinct().collect())
    lowered = F.lower(F.col(text_col))
    n = F.char_length(lowered)

    def substrings_of_length(length: int):
        # All substrings of the given length, by start position 1..n-length+1.
        starts = F.sequence(F.lit(1), F.greatest(n - (length - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.substring(lowered, i, length))

    grams = F.flatten(F.array(*[substrings_of_length(L) for L in lengths]))
    cand = posts.select("post_id", F.explode(F.array_distinct(grams)).alias("keyword"))
    found = (
        cand.join(kw, "keyword")
        .groupBy("post_id")
        .agg(F.array_sort(F.collect_set("keyword")).alias("matched"))
    )
    return posts.join(found, "post_id", "left").withColumn(
        "matched", F.coalesce("matched", F.array().cast("array<string>"))
    )


def keyword_filter(posts: DataFrame, keywords: DataFrame | str) -> DataFrame:
    """Distinct posts mentioning at least one tracked keyword."""
    matched = with_matched_keywords(posts.select("post_id", "text"), keywords)
    return distinct_posts(matched.filter(F.size("matched") > 0)).select(
        "post_id", "text", "matched"
    )


def qualifying_posts(
    posts: DataFrame,
    keywords: DataFrame | str,
    lang: str = "en",
    dedup=None,
) -> DataFrame:
    """Posts to publish (English, tracked keyword, hashtag entity), with location.

    Columns: post_id, key, value, created_at, received_at, location.
    ``dedup`` removes copies of a post (default: ``distinct``; a stream
    passes a key-only de-duplication so its state holds keys, not texts).
    """
    pre = posts.filter((F.col("lang") == lang) & (F.size("hashtags") > 0)).select(
        "post_id", "created_at", "received_at", "user_location", "text"
    )
    matched = with_matched_keywords(pre, keywords).filter(F.size("matched") > 0)
    located = matched.withColumn("location", T.default_location("user_location"))
    return (dedup or distinct_posts)(
        located.select(
            "post_id",
            F.col("post_id").cast("string").alias("key"),
            T.encode_message(F.col("location"), F.col("text")).alias("value"),
            "created_at",
            "received_at",
            "location",
        )
    )


def publish_posts(posts: DataFrame, keywords: DataFrame | str, lang: str = "en") -> DataFrame:
    return qualifying_posts(posts, keywords, lang).select("post_id", "key", "value", "created_at")


def write_to_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish key/value messages to a Kafka topic (needs the Kafka connector)."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def published_records(messages: DataFrame, topic: str = "social.posts") -> DataFrame:
    """Published messages as the records a consumer of their topic reads: one per post, timed by its writing."""
    return messages.select(
        F.lit(topic).alias("topic"),
        F.lit(0).alias("shard"),
        F.col("post_id").alias("log_offset"),
        F.encode("key", "UTF-8").alias("msg_key"),
        F.encode("value", "UTF-8").alias("msg_value"),
        F.col("created_at").alias("broker_ts"),
    )


def send_rate(published: DataFrame) -> DataFrame:
    """Messages per hour of arrival and messages per second within the hour.

    The rate divides by the span between the first and last arrival of the
    hour (fractions kept); null when that span is 0.
    """
    us = F.unix_micros("received_at")
    agg = published.groupBy(T.hour_start("received_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.min(us).alias("_lo"), F.max(us).alias("_hi")
    )
    span = (F.col("_hi") - F.col("_lo")) / 1_000_000.0
    return agg.select(
        "hour_start",
        "messages",
        F.when(span > 0, F.col("messages") / span).alias("rate"),
    )


def ingest_latency(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hour of writing: posts, mean, maximum and approximate 95th percentile lag.

    lag = received_at - created_at in seconds. The percentile is Spark's
    mergeable quantile sketch (``percentile_approx``), so it aggregates
    partially on every split.
    """
    lag = (F.unix_micros("received_at") - F.unix_micros("created_at")) / 1_000_000.0
    d = distinct_posts(posts.select("post_id", "created_at", "received_at"))
    return d.groupBy(T.hour_start("created_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg(lag).alias("mean_lag"),
        F.max(lag).alias("max_lag"),
        F.percentile_approx(lag, 0.95, accuracy).alias("p95_lag"),
    )


def keyword_volume(posts: DataFrame, keywords: DataFrame | str, lang: str = "en") -> DataFrame:
    """Per hour of writing and keyword: distinct English posts mentioning it."""
    pre = posts.filter(F.col("lang") == lang).select("post_id", "created_at", "text")
    matched = distinct_posts(
        with_matched_keywords(pre, keywords).filter(F.size("matched") > 0).select(
            "post_id", "created_at", "matched"
        )
    )
    return (
        matched.select(
            T.hour_start("created_at").alias("hour_start"), F.explode("matched").alias("keyword")
        )
        .groupBy("hour_start", "keyword")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


def post_country_counts(published_with_location: DataFrame) -> DataFrame:
    return T.with_country(published_with_location).groupBy("country").agg(
        F.count(F.lit(1)).alias("posts")
    )
