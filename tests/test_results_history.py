"""The results table over several runs, and the choices of the trend job."""

import datetime as dt

from pyspark.sql import functions as F

from trendlab.operators import messages as M
from trendlab.operators.sentiment import Lexicon
from trendlab.plans import batch, results, trend_job
from trendlab.sources.tables import Tables

#: The tables' days end here or before.
MIDNIGHT = int(dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc).timestamp())


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_daily_runs_are_read_back_whole_and_by_range(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    raw, lexicon, path = t.topic_messages(), Lexicon(t.sentiment_lexicon()), str(tmp_path / "results")
    trend_job.run_by_day(raw, lexicon, path)
    whole = results.read_results(spark, path, with_run=True)
    day = "2026-03-03"
    of_day = raw.where(F.date_format("broker_ts", "yyyy-MM-dd") == day)
    assert _rows(whole.where(F.col("run_date") == day).drop("run_date")) == _rows(trend_job.trend_momentum(of_day, lexicon))
    cut = MIDNIGHT + 1234
    parts = [results.read_results(spark, path, None, cut, True), results.read_results(spark, path, cut, None, True)]
    assert all(p.count() for p in parts) and _rows(parts[0].union(parts[1])) == _rows(whole)
    n = whole.count()
    trend_job.run_by_day(of_day, lexicon, path)  # a day that is run again
    assert results.read_results(spark, path).count() == n


def test_reading_a_table_without_runs(spark, tmp_path):
    assert results.read_results(spark, str(tmp_path / "none")).isEmpty()


def test_tag_rules(spark):
    values = ["#NYC, USA /TLOC/ hi # ##", "X /TLOC/ #SMART #Smart! #smart #日本 #İs"]
    kept = spark.createDataFrame([(v, v.split(" /TLOC/ ")[1]) for v in values], "value string, text string")
    tags = lambda rules: [[t.hashtag for t in r.tags] for r in kept.select(rules.tags().alias("tags")).collect()]
    assert tags(M.TagRules()) == [["#NYC", "##"], ["#", "#Smart", "#smart", "#", "#s"]]
    assert tags(M.TagRules(text_only=True, any_case=True, drop_empty=True)) == [[], ["#smart"] * 3 + ["#is"]]


def test_merged_tags_count_all_spellings(spark, sf0001):
    merged = batch.merged_tag_trends(spark, sf0001)
    assert merged.where(~F.col("hashtag").rlike("^#[a-z0-9#]*[a-z0-9][a-z0-9#]*$")).isEmpty() and not merged.isEmpty()
