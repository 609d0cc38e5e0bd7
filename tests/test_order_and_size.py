"""Streams and results hold up when input is out of order, lists are large and settings differ."""

from pyspark.sql import functions as F

from table_folders import data_dir
from trendlab import schema
from trendlab.functions import text as T
from trendlab.operators.sentiment import Lexicon, model_scorer
from trendlab.plans import batch, results, trend_job
from trendlab.sources.tables import Tables
from trendlab.streaming import jobs
from trendlab.streaming import sources as SRC


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_publish_stream_loses_no_post_that_comes_out_of_order(spark, tmp_path):
    tables = data_dir("odd")
    feed = Tables(spark, tables, spread=False).feed_posts().withColumn("part", F.monotonically_increasing_id() % 4)
    keywords = Tables(spark, tables).track_keywords()
    src, out, checkpoint = (str(tmp_path / n) for n in ("feed", "out", "checkpoint"))
    for part in range(4):  # each part is a run of its own that resumes the one before
        feed.where(F.col("part") == part).drop("part").write.mode("append").parquet(src)
        jobs.run_stream(SRC.feed_file_stream(spark, src), out, checkpoint, writer=jobs.publish_writer(out, keywords))
    got = jobs.read_stream_output(spark, out, jobs._PUBLISHED).drop("received_at")
    assert _rows(got) == _rows(batch.publish_posts(spark, tables))


def test_streams_take_large_lists(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    words = spark.range(3000).select(F.concat(F.lit("unused"), "id").alias("token"), F.lit(1).alias("valence"))
    large = Lexicon(t.sentiment_lexicon().unionByName(words))
    assert not large.inline
    raw = SRC.topic_file_stream(spark, t.path("topic_messages"))
    jobs.run_stream(jobs.stream_cells(raw, large), str(tmp_path / "cells"), str(tmp_path / "cells-checkpoint"))
    cells = spark.read.parquet(str(tmp_path / "cells")).select("timestamp", "hashtag", "country", F.round("sentiment_score", 9))
    assert _rows(cells) == _rows(jobs.stream_sliding_cells(spark, sf0001).select("timestamp", "hashtag", "country", F.round("sentiment_score", 9)))

    keywords = t.track_keywords().select("keyword").unionByName(spark.range(6000).select(F.concat(F.lit("unused"), "id").alias("keyword")))
    out = str(tmp_path / "posts")
    jobs.run_stream(SRC.feed_file_stream(spark, t.path("feed_posts")), out, str(tmp_path / "posts-checkpoint"), writer=jobs.publish_writer(out, keywords))
    assert _rows(jobs.read_stream_output(spark, out, jobs._PUBLISHED).drop("received_at")) == _rows(batch.publish_posts(spark, sf0001))


def test_trend_job_takes_any_scorer(spark, sf0001):
    def failing_model():
        def classes(sentences):
            raise RuntimeError("made to fail")

        return classes

    rows = trend_job.trend_momentum(Tables(spark, sf0001).topic_messages(), model_scorer(failing_model))
    scores = {r[0] for r in rows.select("sentiment_score").distinct().collect()}
    assert scores == {2.0}


def test_a_line_break_is_text_and_ends_no_location(spark):
    value = spark.createDataFrame([("X /TLOC/ \n",), ("X /TLOC/ ",)], "v string")
    assert [r[0] for r in value.select(T.message_is_kept("v")).collect()] == [True, False]
    places = spark.createDataFrame([("Paris,\n",), ("Austin, TX,\n",)], "location string")
    assert {r["country"] for r in T.with_country(places).collect()} == {"UNKNOWN"}


def test_reset_empties_the_table_in_every_session_and_reads_are_pruned(spark, tmp_path):
    row = lambda hour: spark.createDataFrame([(hour * 3600 + 15, "#a", 2.0, "NEUTRAL", "X", 1, 1.0, 0.0, 0.3)], schema.TREND_RESULT)
    path, key = str(tmp_path / "trends"), "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        results.write_results(row(1), path)
        results.write_results(row(2), path, reset_output=True)
    finally:
        spark.conf.set(key, before)
    results.write_results(row(5), path)
    assert [r.timestamp // 3600 for r in results.read_results(spark, path).orderBy("timestamp").collect()] == [2, 5]
    recent = results.read_results(spark, path, since=5 * 3600)
    assert recent.count() == 1
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(hour" in plan
