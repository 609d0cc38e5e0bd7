"""Who is behind a hashtag: many people, or one account and repeated texts.

A trend pushed by an automated account shows in two figures per hashtag: the
share of its posts that its most active author wrote, and the share whose
text occurs more than once among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlab.operators.ingest import distinct_posts


def text_without_links(text: str) -> Column:
    """The text without links and white space, so that copies with another short link are equal."""
    return F.regexp_replace(F.regexp_replace(text, r"http\S*", ""), r"\s+", "")


def tag_set(hashtags: str) -> Column:
    """The distinct hashtags of a post in lower case, without empty ones."""
    return F.array_distinct(F.filter(F.transform(hashtags, F.lower), lambda t: t.isNotNull() & (t != "")))


def hashtag_authorship(posts: DataFrame) -> DataFrame:
    """Per hashtag: posts, distinct authors, and the shares of its top author and of repeated texts.

    Authors and texts are counted in one pass: every post gives its hashtag one
    fact of each kind, and equal facts are summed before the shuffle, so that a
    hashtag in a third of all posts costs no task more than others.
    """
    author = F.struct(F.lit(True).alias("by_author"), F.col("user_id").cast("string").alias("value"))
    text = F.struct(F.lit(False).alias("by_author"), F.md5(text_without_links("text")).alias("value"))
    facts = (
        distinct_posts(posts)
        .select(tag_set("hashtags").alias("tags"), F.array(author, text).alias("facts"))
        .select(F.explode("tags").alias("hashtag"), "facts")
        .select("hashtag", F.inline("facts"))
    )
    counts = facts.groupBy("hashtag", "by_author", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("by_author") & F.col("value").isNotNull()
    totals = counts.groupBy("hashtag").agg(
        F.sum(F.when(F.col("by_author"), F.col("n"))).alias("posts"),
        F.count_if(known).alias("authors"),
        F.max(F.when(known, F.col("n"))).alias("top"),
        F.sum(F.when(~F.col("by_author") & (F.col("n") > 1), F.col("n"))).alias("repeated"),
    )
    share = lambda n: F.coalesce(F.col(n) / F.col("posts"), F.lit(0.0))
    return totals.select(
        "hashtag", "posts", "authors", share("top").alias("top_author_share"), share("repeated").alias("repeated_share")
    )
