"""The join forms used for large keyword lists and lexicons equal the in-row forms."""

from pyspark.sql import functions as F

from trendlab.operators import ingest as I
from trendlab.operators import messages as M
from trendlab.operators import sentiment as SE
from trendlab.schema import RECORD_KEY
from trendlab.sources.tables import Tables


def test_other_keyword_forms_equal_inline(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    inline = {r.post_id: list(r.matched) for r in I.keyword_filter(t.feed_posts(), t.track_keywords()).collect()}
    monkeypatch.setattr(I, "MAX_INLINE_KEYWORDS", 0)
    by_automaton = {r.post_id: list(r.matched) for r in I.keyword_filter(t.feed_posts(), t.track_keywords()).collect()}
    monkeypatch.setattr(I, "MAX_AUTOMATON_KEYWORDS", 0)
    joined = {r.post_id: list(r.matched) for r in I.keyword_filter(t.feed_posts(), t.track_keywords()).collect()}
    assert joined == by_automaton == inline and len(inline) > 0


def test_large_keyword_lists_need_no_shuffle(spark, sf001):
    t = Tables(spark, sf001)
    many = spark.range(100_000).select(F.concat(F.lit("unused"), "id").alias("keyword")).union(t.track_keywords().select("keyword"))
    got = I.with_matched_keywords(Tables(spark, sf001, spread=False).feed_posts().select("post_id", "text"), many)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    few = I.with_matched_keywords(t.feed_posts().select("post_id", "text"), t.track_keywords())
    assert sorted(map(tuple, got.select("post_id", "matched").collect())) == sorted(map(tuple, few.select("post_id", "matched").collect()))


def test_keyword_parameter_equals_table(spark, sf001):
    t = Tables(spark, sf001)
    table_kw = sorted(r.keyword for r in I.normalized_keywords(t.track_keywords()).collect())
    by_param = I.keyword_filter(t.feed_posts(), ", ".join(table_kw) + ", ,")
    by_table = I.keyword_filter(t.feed_posts(), t.track_keywords())
    assert sorted(map(tuple, by_param.collect())) == sorted(map(tuple, by_table.collect()))


def test_lexicon_join_form_equals_inline(spark, sf001):
    t = Tables(spark, sf001)
    kept = M.kept_messages(M.read_topic_records(t.topic_messages()))
    inline = SE.Lexicon(t.sentiment_lexicon())
    joined = SE.Lexicon(t.sentiment_lexicon(), max_inline=0)
    assert inline.inline and not joined.inline
    a = SE.message_sentiment(kept, inline, RECORD_KEY).select(*RECORD_KEY, F.col("sentiment").alias("a"))
    b = SE.message_sentiment(kept, joined, RECORD_KEY).select(*RECORD_KEY, F.col("sentiment").alias("b"))
    diff = a.join(b, RECORD_KEY, "full_outer").filter(
        F.col("a").isNull() | F.col("b").isNull() | (F.abs(F.col("a") - F.col("b")) > 1e-12)
    )
    assert diff.count() == 0 and a.count() > 0


def test_registered_join_form_equals_message_sentiment(spark, sf001):
    from trendlab.plans import batch

    a = sorted((r.topic, r.shard, r.log_offset, round(r.sentiment, 9), r.sentiment_type) for r in batch.message_sentiment(spark, sf001).collect())
    b = sorted((r.topic, r.shard, r.log_offset, round(r.sentiment, 9), r.sentiment_type) for r in batch.message_sentiment_lexicon_join(spark, sf001).collect())
    assert a == b
