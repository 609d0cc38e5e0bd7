"""The most mentioned hashtags of all time, from a summary of bounded size that is carried from run to run.

The summary keeps counters of the ``COUNTERS`` most mentioned hashtags. When a
run brings more, the count of the first one that finds no place is taken off
all counters. What is taken off in all runs together is less than one part in
``COUNTERS`` of all mentions, and it bounds the error of every counter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashtags in the summary; counters are off by less than 0.05 % of all mentions.
COUNTERS = 2_000

SUMMARY = "hashtag string, mentions long"


def add_mentions(summary: DataFrame, mentions: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The summary (hashtag, mentions) with the hashtags of further mentions, one row per occurrence.

    Mentions are counted exactly first, pre-summed in every split.
    """
    new = mentions.groupBy("hashtag").agg(F.count("*").alias("mentions"))
    together = summary.unionByName(new).groupBy("hashtag").agg(F.sum("mentions").alias("mentions"))
    best = together.orderBy(F.desc("mentions"), "hashtag").limit(counters + 1)
    # The smallest of counters + 1 counts has no place; with fewer hashtags nothing is taken off.
    bound = best.groupBy().agg(F.when(F.count("*") > counters, F.min("mentions")).otherwise(0).alias("bound"))
    return best.crossJoin(F.broadcast(bound)).select("hashtag", (F.col("mentions") - F.col("bound")).alias("mentions")).where("mentions > 0")


def top_hashtags(summary: DataFrame, k: int = 10) -> DataFrame:
    return summary.orderBy(F.desc("mentions"), "hashtag").limit(k)
