"""Properties of the trend rows that hold for any input."""

import itertools

from pyspark.sql import functions as F

from trendlab.functions import text as T
from trendlab.operators.sentiment import Lexicon
from trendlab.plans import trend_job
from trendlab.sources.tables import Tables


def rows_of(df):
    return sorted(
        (r.timestamp, r.hashtag, r.country, r.frequency, round(r.sentiment_score, 9), round(r.trend_score, 9))
        for r in df.collect()
    )


def test_rows_do_not_depend_on_input_split_or_order(spark, sf001):
    t = Tables(spark, sf001, spread=False)
    lex = Lexicon(t.sentiment_lexicon())
    raw = t.topic_messages()
    a = trend_job.trend_momentum(raw.repartition(3), lex)
    b = trend_job.trend_momentum(raw.repartition(13).orderBy(F.rand(7)), lex)
    assert rows_of(a) == rows_of(b)


def test_scores_bounded_and_first_cells(spark, sf001):
    t = Tables(spark, sf001)
    rows = trend_job.trend_momentum(t.topic_messages(), Lexicon(t.sentiment_lexicon()))
    assert rows.filter((F.col("trend_score") < 0) | (F.col("trend_score") > 1) | (F.col("frequency") < 1)).count() == 0
    first = rows.groupBy("hashtag", "country").agg(F.min("timestamp").alias("timestamp"))
    firsts = rows.join(first, ["hashtag", "country", "timestamp"])
    assert firsts.filter((F.col("trend_velocity") != 1.0) | (F.col("trend_momentum") != 0.0)).count() == 0


def test_cleaning_drops_retweet_marks_and_signs_as_in_one_pass(spark):
    # Made-up texts: every sequence of up to four of these pieces.
    pieces = ["RT", "T", "_", "a9", "é", "٣", "😀", "-", "@", "#", " ", "\t", "\u0085", "http"]
    texts = ["".join(p) for n in range(5) for p in itertools.product(pieces, repeat=n)]
    once = F.regexp_replace("text", r"((?<![\p{L}\p{Nd}_])[A-Za-z0-9_]*RT)|[^a-zA-Z0-9\s.,!@]", "")
    for pattern, new in ((r"http\S+", ""), (r"@\w+", "Foo"), ("^Foo", ""), (r"\s+", " ")):
        once = F.regexp_replace(once, pattern, new)
    tag = F.regexp_replace("text", r"([A-Za-z0-9_]*RT)|[^a-zA-Z0-9#]", "")
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert rows.where((T.clean_text("text") != T.strip_control(once)) | (T.normalize_hashtag("text") != tag)).isEmpty()
