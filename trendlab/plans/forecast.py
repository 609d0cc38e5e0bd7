"""Forecast of each hashtag's mentions in the next hour.

A linear regression on the hashtag's recent hours: its mentions in this and the
two hours before, in the hour a day before the one to predict, and its averages
over six hours and a day. Least squares weighs errors as the report's users do,
by their square. The lags are read in one sorted pass per hashtag, whose rows
are bounded by the number of hours, however popular it is.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlab.plans.workspace import checkpointed

HOUR, DAY = 3_600, 86_400
#: Hours before the current one whose mentions are features; 23 hours ago is a day before the predicted hour.
LAGS = (1, 2, 23)
#: Hours, the current one included, over which mentions are averaged.
AVERAGES = (6, 24)
FEATURES = ["mentions", *(f"lag_{k}" for k in LAGS), *(f"mean_{n}" for n in AVERAGES)]


def with_recent_hours(hourly: DataFrame) -> DataFrame:
    """(hour_start, hashtag, mentions) with the features and ``next``, the mentions in the following hour; hours without any count as 0."""
    hours = Window.partitionBy("hashtag").orderBy("hour_start")

    def total(first: int, last: int):
        return F.coalesce(F.sum("mentions").over(hours.rangeBetween(first * HOUR, last * HOUR)), F.lit(0))

    lags = {f"lag_{k}": total(-k, -k) for k in LAGS}
    means = {f"mean_{n}": total(1 - n, 0) / n for n in AVERAGES}
    return hourly.withColumns({**lags, **means, "next": total(1, 1)})


def trend_forecast(hourly: DataFrame) -> DataFrame:
    """The expected mentions in the following hour for every hashtag and hour of the last day.

    ``hourly`` has (hour_start, hashtag, mentions). The model learns from the
    hours before that day only. Where these are too few to learn from, the
    present mentions are the forecast.
    """
    hours = checkpointed(with_recent_hours(hourly.select("hour_start", "hashtag", "mentions")))
    last = hours.agg(F.max("hour_start")).first()[0] or 0
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = hours.where(F.col("hour_start") + HOUR <= last - DAY)
    recent = hours.where(F.col("hour_start") > last - DAY)
    if len(known.limit(len(FEATURES) + 1).collect()) <= len(FEATURES):
        expected = recent.withColumn("prediction", F.col("mentions").cast("double"))
    else:
        model = LinearRegression(labelCol="next", solver="normal").fit(assembler.transform(known))
        expected = model.transform(assembler.transform(recent))
    return expected.select("hour_start", "hashtag", "mentions", F.greatest("prediction", F.lit(0.0)).alias("predicted"))
