"""Small stored summaries that answer questions about long spans without reading old records again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.operators import frequent, latency
from trendlab.operators import messages as M
from trendlab.plans.trend_job import by_day


def store_lag_summaries(posts: DataFrame, path: str) -> None:
    """Append the hourly delay summaries of ``posts`` to the table at ``path``."""
    latency.hourly_lag_summaries(posts).write.mode("append").parquet(path)


def lag_percentiles_of(spark: SparkSession, path: str, ranges: DataFrame | None = None) -> DataFrame:
    """Delay percentiles of ranges (from_ts, to_ts) of full hours, by default of every day, from the summaries at ``path``."""
    stored = spark.read.schema("hour_start long, lags binary").parquet(path)
    return latency.lag_percentiles(stored, latency.days_with_posts(stored) if ranges is None else ranges)


def top_hashtags_by_day(raw: DataFrame, path: str, k: int = 10, counters: int = frequent.COUNTERS) -> DataFrame:
    """(run_date, hashtag, mentions): after each day of records the ``k`` most mentioned hashtags so far.

    One run per day, in day order. A run reads its day's records and the
    summary that the run before it stored under ``path``, and stores its own.
    """
    spark = raw.sparkSession
    summary = spark.createDataFrame([], frequent.SUMMARY)
    listed = spark.createDataFrame([], f"run_date date, {frequent.SUMMARY}")
    for date, records in by_day(raw):
        folder = f"{path}/run_date={date}"
        frequent.add_mentions(summary, M.mentions(records), counters).write.mode("overwrite").parquet(folder)
        summary = spark.read.schema(frequent.SUMMARY).parquet(folder)
        listed = listed.unionByName(frequent.top_hashtags(summary, k).withColumn("run_date", F.lit(date)))
    return listed
