"""Delay from writing a post to its arrival, for any range of hours, from small hourly summaries.

A summary is a quantile sketch of the delays of one hour. Sketches merge
without losing accuracy, so a range of any length is answered from the
summaries of its hours, without reading posts. A percentile's place among the
ordered delays is off by 0.13 % of the posts at most in 99 of 100 cases, and
practically never by 0.5 %.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlab.functions import text as T
from trendlab.operators.ingest import distinct_posts

HOUR, DAY = 3_600, 86_400
#: Size of a sketch; the error falls almost in proportion.
SKETCH_SIZE = 4096
PERCENTILES = (50, 95, 99)


def hourly_lag_summaries(posts: DataFrame) -> DataFrame:
    """One row per hour of writing: (hour_start, lags), a sketch of received_at - created_at in seconds.

    Copies of a post count once. Summaries of posts that come later are simply
    further rows; ranges take in all rows of an hour.
    """
    lag = (F.unix_micros("received_at") - F.unix_micros("created_at")) / 1_000_000.0
    once = distinct_posts(posts.select("post_id", "created_at", "received_at"))
    return once.groupBy(T.hour_start("created_at").alias("hour_start")).agg(F.kll_sketch_agg_double(lag, F.lit(SKETCH_SIZE)).alias("lags"))


def days_with_posts(summaries: DataFrame) -> DataFrame:
    """Every UTC day that has summaries, as a range (from_ts, to_ts)."""
    start = (F.floor(F.col("hour_start") / DAY) * DAY).cast("long")
    return summaries.select(start.alias("from_ts"), (start + DAY).alias("to_ts")).distinct()


def lag_percentiles(summaries: DataFrame, ranges: DataFrame, percentiles: Sequence[int] = PERCENTILES) -> DataFrame:
    """Posts and delay percentiles of each range (from_ts, to_ts) of full hours that holds posts; ranges may overlap."""
    hours = F.sequence("from_ts", F.col("to_ts") - HOUR, F.lit(HOUR))
    wanted = ranges.distinct().where("from_ts < to_ts").select("from_ts", "to_ts", F.explode(hours).alias("hour_start"))
    merged = wanted.join(summaries, "hour_start").groupBy("from_ts", "to_ts").agg(F.kll_merge_agg_double("lags", F.lit(SKETCH_SIZE)).alias("lags"))
    return merged.select(
        "from_ts",
        "to_ts",
        F.kll_sketch_get_n_double("lags").alias("posts"),
        *(F.kll_sketch_get_quantile_double("lags", F.lit(p / 100)).alias(f"p{p}_lag") for p in percentiles),
    )
