"""Reading the trend results: filters, top-k reports, leaderboards, life spans.

Over a results table stored as parquet these filters reach the scan
(country, timestamp and score predicates are pushed down). Top-k reports
use ``orderBy().limit()``, which Spark plans as a per-partition top-k plus a
final merge (``TakeOrderedAndProject``); per-group top-k reports filter a
``row_number`` with a constant bound, which Spark turns into a per-partition
group limit before the shuffle, so only k rows per group and split move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlab.functions import scoring as S
from trendlab.plans.workspace import checkpointed

TOP_K = 10
STRONG_SCORE = 0.5
EMERGING_MOMENTUM = 0.5
RECENT_SPAN_SECONDS = 1800


def strong_trends(rows: DataFrame, threshold: float = STRONG_SCORE) -> DataFrame:
    return rows.filter(F.col("trend_score") > threshold)


def emerging_trends(rows: DataFrame, threshold: float = EMERGING_MOMENTUM) -> DataFrame:
    return rows.filter(F.col("trend_momentum") > threshold)


def country_trends(rows: DataFrame, country: str = "USA") -> DataFrame:
    return rows.filter(F.col("country") == country)


def recent_trends(
    rows: DataFrame, as_of: int | None = None, span_seconds: int = RECENT_SPAN_SECONDS
) -> DataFrame:
    """Rows with ``timestamp >= as_of - span``; ``as_of`` defaults to the latest timestamp.

    The default is a scalar subquery, evaluated once by Spark, not a value
    pulled to the client first.
    """
    if as_of is None:
        bound: Column = rows.select(F.max("timestamp")).scalar() - span_seconds
    else:
        bound = F.lit(int(as_of) - span_seconds)
    return rows.filter(F.col("timestamp") >= bound)


def _score_order(with_country: bool = True) -> list[Column]:
    order = [F.col("trend_score").desc(), F.col("hashtag").asc()]
    if with_country:
        order.append(F.col("country").asc())
    order.append(F.col("timestamp").asc())
    return order


def top_trends(rows: DataFrame, k: int = TOP_K, with_country: bool = True) -> DataFrame:
    """The k best rows by score (ties: hashtag, country, timestamp), ranked 1..k."""
    order = _score_order(with_country)
    best = rows.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_trends_overall(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_trends(rows, k).select(
        "rank", "timestamp", "hashtag", "country", "frequency", "trend_momentum", "trend_score"
    )


def country_top_trends(rows: DataFrame, country: str = "USA", k: int = TOP_K) -> DataFrame:
    return top_trends_overall(country_trends(rows, country), k)


def worldwide_top_trends(world: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_trends(world, k, with_country=False).select(
        "rank", "timestamp", "hashtag", "frequency", "trend_score"
    )


def console_top_trends(
    rows: DataFrame, threshold: float = STRONG_SCORE, k: int = TOP_K
) -> DataFrame:
    """Per window end, the k best rows above the threshold, ranked 1..k."""
    w = Window.partitionBy("timestamp").orderBy(
        F.col("trend_score").desc(), F.col("hashtag").asc(), F.col("country").asc()
    )
    return (
        strong_trends(rows, threshold)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("timestamp", "rank", "hashtag", "country", "frequency", "trend_score")
    )


def show_top_trends(rows: DataFrame, threshold: float = STRONG_SCORE, k: int = TOP_K) -> None:
    """Print the k best rows above the threshold, values untruncated."""
    top_trends(strong_trends(rows, threshold), k).drop("rank").show(k, truncate=False)


def _peak(score: str = "trend_score") -> Column:
    # Largest score; among equal scores the earliest timestamp (largest -timestamp).
    return F.max(F.struct(F.col(score).alias("score"), (-F.col("timestamp")).alias("neg_ts")))


def country_leaderboard(rows: DataFrame, per_country: int = 3) -> DataFrame:
    """Per country, the hashtags with the best peak score, ranked 1..n."""
    best = rows.groupBy("country", "hashtag").agg(_peak().alias("_p")).select(
        "country",
        "hashtag",
        F.col("_p.score").alias("best_score"),
        (-F.col("_p.neg_ts")).alias("best_timestamp"),
    )
    w = Window.partitionBy("country").orderBy(F.col("best_score").desc(), F.col("hashtag").asc())
    return (
        best.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= per_country)
        .select("country", "rank", "hashtag", "best_score", "best_timestamp")
    )


def trend_lifecycle(rows: DataFrame) -> DataFrame:
    """Per hashtag and country: first and last window, cells, peak frequency and score."""
    return rows.groupBy("hashtag", "country").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("cells"),
        F.max("frequency").cast("int").alias("peak_frequency"),
        _peak().alias("_p"),
    ).select(
        "hashtag",
        "country",
        "first_seen",
        "last_seen",
        "cells",
        "peak_frequency",
        F.col("_p.score").alias("peak_score"),
        (-F.col("_p.neg_ts")).alias("peak_timestamp"),
    )


def with_trend_type(vm: DataFrame) -> DataFrame:
    return vm.withColumn("trend_type", S.trend_type("trend_velocity", "trend_momentum"))


def trend_type_counts(typed: DataFrame) -> DataFrame:
    return typed.groupBy("timestamp", "trend_type").agg(F.count(F.lit(1)).alias("cells"))


def normalized_trend_score(rows: DataFrame) -> DataFrame:
    """Min-max normalised score among all rows of the same window end.

    The bounds are aggregated per window end, pre-summed in every split, and
    joined back, so that no task has to hold all rows of a window.
    """
    scores = checkpointed(rows.select("timestamp", "hashtag", "country", "trend_score"))
    bounds = scores.groupBy("timestamp").agg(F.min("trend_score").alias("lowest"), F.max("trend_score").alias("highest"))
    normalized = S.min_max_normalize("trend_score", F.col("lowest"), F.col("highest")).alias("normalized")
    return scores.join(bounds, "timestamp").select("timestamp", "hashtag", "country", "trend_score", normalized)


def sample_records(records: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """About ``fraction`` of the records, chosen by a hash of their identity.

    The choice depends only on (topic, shard, log_offset) and the seed, never
    on content or time, and is the same on every rerun and input split.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), "topic", "shard", "log_offset"), F.lit(buckets))
    return records.filter(h < F.lit(int(round(fraction * buckets))))
