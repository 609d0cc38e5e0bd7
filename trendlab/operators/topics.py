"""Topics: hashtags that posts carry together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlab.operators.authorship import tag_set
from trendlab.operators.graph import connected_components
from trendlab.operators.ingest import distinct_posts
from trendlab.plans.workspace import checkpointed

#: Posts that two related hashtags share at least.
MIN_SHARED = 3
#: How many times as often as by chance related hashtags occur together.
MIN_LIFT = 3


def tag_counts(posts: DataFrame) -> DataFrame:
    """Posts per hashtag and per pair of hashtags: (a, b, posts), a < b.

    Rows without ``b`` count single hashtags; the row without either counts
    all posts. All come from one pass and one shuffle, and equal pairs are
    summed before it, so a pair in a third of all posts costs no task more.
    """
    sorted_tags = F.array_sort(tag_set("hashtags"))
    tags = distinct_posts(posts.select("post_id", "hashtags")).select(sorted_tags.alias("tags"))
    pair = lambda a, b: F.struct(a.cast("string").alias("a"), b.cast("string").alias("b"))
    nothing = F.lit(None)
    pairs = F.flatten(F.transform("tags", lambda a, i: F.transform(F.slice("tags", i + 2, F.size("tags")), lambda b: pair(a, b))))
    counted = F.concat(F.array(pair(nothing, nothing)), F.transform("tags", lambda a: pair(a, nothing)), pairs)
    return tags.select(F.inline(counted)).groupBy("a", "b").agg(F.count("*").alias("posts"))


def related_tags(counts: DataFrame, min_shared: int = MIN_SHARED, min_lift: int = MIN_LIFT) -> DataFrame:
    """Pairs (a, b) with at least ``min_shared`` posts in common, and ``min_lift`` times as many as by chance."""
    single = counts.where("a IS NOT NULL AND b IS NULL")
    of_a = single.select("a", F.col("posts").alias("posts_a"))
    of_b = single.select(F.col("a").alias("b"), F.col("posts").alias("posts_b"))
    everything = counts.where("a IS NULL").select("posts").scalar()
    wide = lambda c: c.cast("decimal(19, 0)")  # products of counts can exceed 64 bits
    shared = counts.where(F.col("b").isNotNull() & (F.col("posts") >= min_shared))
    expected = wide(F.col("posts_a")) * wide(F.col("posts_b"))
    return shared.join(of_a, "a").join(of_b, "b").where(wide(F.col("posts")) * wide(everything) >= expected * min_lift).select("a", "b")


def hashtag_topics(posts: DataFrame) -> DataFrame:
    """Hashtags linked by a chain of related pairs: (hashtag, topic, topic_size, posts).

    A topic is named after its smallest hashtag. Hashtags related to no other
    are left out.
    """
    counts = checkpointed(tag_counts(posts))
    topics = checkpointed(connected_components(related_tags(counts)))
    sizes = topics.groupBy("root").agg(F.count("*").alias("topic_size"))
    posts_of = counts.where("b IS NULL").select(F.col("a").alias("node"), "posts")
    named = topics.join(sizes, "root").join(posts_of, "node")
    return named.select(F.col("node").alias("hashtag"), F.col("root").alias("topic"), "topic_size", "posts")
