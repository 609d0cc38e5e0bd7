"""The mentions forecast beats repeating the present hour, and never looks ahead."""

from pyspark.sql import functions as F

from trendlab.plans import batch, forecast


def _errors(forecasts):
    hours = {(r.hour_start, r.hashtag): r.mentions for r in forecasts}
    last = max(hour for hour, _ in hours)
    judged = [(r.predicted, r.mentions, hours.get((r.hour_start + 3600, r.hashtag), 0)) for r in forecasts if r.hour_start < last]
    return sum((p - a) ** 2 for p, _, a in judged), sum((m - a) ** 2 for _, m, a in judged)


def test_forecast_is_better_than_the_present_hour(spark, sf001):
    got = batch.trend_forecast(spark, sf001).collect()
    timeline = batch.hashtag_sentiment_timeline(spark, sf001)
    last = timeline.agg(F.max("hour_start")).first()[0]
    assert {tuple(r)[:3] for r in got} == {tuple(r) for r in timeline.where(F.col("hour_start") > last - 86400).select("hour_start", "hashtag", "mentions").collect()}
    model, present = _errors(got)
    print(model / present)
    assert model < 0.8 * present and min(r.predicted for r in got) >= 0


def test_later_hours_change_no_forecast(spark):
    rows = [(h * 3600, tag, 1 + (h * k) % 7) for h in range(80) for k, tag in enumerate(["#a", "#b", "#c"], 2)]
    table = lambda rows: spark.createDataFrame(rows, "hour_start long, hashtag string, mentions long")
    before = {tuple(r)[:2]: r.predicted for r in forecast.trend_forecast(table(rows)).collect()}
    changed = [(h, t, n + 50 * (h >= 70 * 3600)) for h, t, n in rows]
    after = {tuple(r)[:2]: r.predicted for r in forecast.trend_forecast(table(changed)).collect()}
    early = [k for k in before if k[0] < 70 * 3600]
    assert early and all(abs(before[k] - after[k]) < 1e-9 for k in early)


def test_too_few_hours_to_learn_from(spark):
    table = spark.createDataFrame([(0, "#a", 3)], "hour_start long, hashtag string, mentions long")
    assert [tuple(r) for r in forecast.trend_forecast(table).collect()] == [(0, "#a", 3, 3.0)]
    assert forecast.trend_forecast(table.limit(0)).isEmpty()
