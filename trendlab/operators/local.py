"""Hashtags that a country uses beyond what their worldwide popularity explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlab.plans.workspace import checkpointed

TOP_K = 10


def local_trends(mentions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per day and country the ``k`` hashtags with the largest surplus over their expected mentions.

    ``mentions`` has a row per hashtag occurrence: (day, country, hashtag). A
    hashtag is expected as often as its share in the day's worldwide mentions
    suggests. Mentions are summed once; totals come from those sums. Surpluses
    are compared as whole numbers.
    """
    counts = checkpointed(mentions.groupBy("day", "country", "hashtag").agg(F.count("*").alias("mentions")))
    of_country = counts.groupBy("day", "country").agg(F.sum("mentions").alias("in_country"))
    of_tag = counts.groupBy("day", "hashtag").agg(F.sum("mentions").alias("of_tag"))
    of_day = of_country.groupBy("day").agg(F.sum("in_country").alias("all"))
    wide = lambda c: F.col(c).cast("decimal(19, 0)")
    surplus = wide("mentions") * wide("all") - wide("of_tag") * wide("in_country")
    order = Window.partitionBy("day", "country").orderBy(F.desc("scaled"), "hashtag")
    expected = F.col("of_tag") * F.col("in_country").cast("double") / F.col("all")
    return (
        counts.join(of_country, ["day", "country"])
        .join(of_tag, ["day", "hashtag"])
        .join(of_day, "day")
        .withColumn("scaled", surplus)
        .where("scaled > 0")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("day", "country", "rank", "hashtag", "mentions", expected.alias("expected"), (F.col("scaled").cast("double") / F.col("all")).alias("surplus"))
    )
