"""Column functions and operators on small hand-made rows with known answers."""

import math

import pytest
from pyspark.sql import functions as F

from trendlab.functions import scoring as S
from trendlab.functions import text as T
from trendlab.operators import messages as M
from trendlab.operators import momentum as MO
from trendlab.operators import reports as R
from trendlab.operators import sentiment as SE
from trendlab.operators import serve as SV
from trendlab.operators import trends as TR
from trendlab.schema import TREND_RESULT

# A test lexicon: good, great, fast, love = +1; bad, awful, slow = -1.
TEST_LEXICON = [("good", 1), ("great", 1), ("fast", 1), ("love", 1), ("bad", -1), ("awful", -1), ("slow", -1)]


def one_col(spark, values, col_type="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {col_type}")


def apply(spark, fn, values, col_type="string"):
    return [r[0] for r in one_col(spark, values, col_type).select(fn(F.col("x"))).collect()]


def test_decode_split(spark):
    # Wire values made up for the test, including malformed ones.
    values = [
        "NATION_3 /TLOC/ up #view #K_2 #view",
        "no separator #a",
        "X /TLOC/ ",
        " /TLOC/ hi #a",
        "#NYC, USA /TLOC/ hi # ##",
        "A /TLOC/ b #c /TLOC/ d #e",
        "X /TLOC/  /TLOC/ #z",
    ]
    df = spark.createDataFrame(
        [("t", 0, i, None, v) for i, v in enumerate(values)], "topic string, shard int, log_offset long, key string, value string"
    ).withColumn("ts", F.current_timestamp())
    got = {r.log_offset: (r.location, r.text) for r in M.decode_messages(df).collect()}
    assert got == {0: ("NATION_3", "up #view #K_2 #view"), 3: ("", "hi #a"), 4: ("#NYC, USA", "hi # ##"), 5: ("A", "b #c"), 6: ("X", "")}
    tags = M.normalize_hashtags(M.extract_hashtags(M.kept_messages(df)))
    by_msg = {}
    for r in tags.orderBy("log_offset", "token_pos").collect():
        by_msg.setdefault(r.log_offset, []).append((r.raw_tag, r.hashtag))
    assert by_msg[0] == [("#view", "#view"), ("#K_2", "#K2"), ("#view", "#view")]
    assert by_msg[4] == [("#NYC,", "#NYC"), ("##", "##")]
    assert by_msg[5] == [("#c", "#c"), ("#e", "#e")]


def test_rejected_reasons(spark):
    # Made-up records covering each reason.
    rows = [("t", 0, 1, None), ("t", 0, 2, "no separator #a"), ("t", 0, 3, "X /TLOC/ "), ("t", 0, 4, "X /TLOC/ no tag"), ("t", 0, 5, "X /TLOC/ #ok")]
    df = spark.createDataFrame(rows, "topic string, shard int, log_offset long, value string")
    got = {r.log_offset: r.reason for r in M.rejected_messages(df).collect()}
    assert got == {1: "null_value", 2: "no_separator", 3: "no_text", 4: "no_hashtag"}


def test_normalize_hashtag(spark):
    got = apply(spark, T.normalize_hashtag, ["#bitcoin!", "#a_b", "#SMART", "#RTnow", "#日本", "#a\n#b", "#K_2"])
    assert got == ["#bitcoin", "#ab", "#", "#now", "#", "#a#b", "#K2"]


def test_is_hashtag_token(spark):
    got = apply(spark, T.is_hashtag_token, ["#", "##", "#a", "#\t", "# ", "a#b", "#\n#b"])
    assert got == [False, True, True, False, False, False, True]


@pytest.mark.parametrize(
    "location,expected",
    [
        (None, "UNKNOWN"), ("", "UNKNOWN"), ("   ", "UNKNOWN"), (",", "UNKNOWN"), (",,,", "UNKNOWN"),
        ("Austin, TX", "USA"), ("London, UK", "USA"), ("Leeds, Yorks, UK", "UK"),
        ("Cedar Falls, NATION_3", "NATION3"), ("NATION_3", "NATION_3"), ("Paris,", "PARIS"),
        ("U.S.A.", "U.S.A."), ("U.S.A., x!", "X"), ("a, b, c", "C"), ("  straße \n", "STRASSE"),
        ("México, mx", "USA"), ("x, México", "MÉXICO"),
    ],
)
def test_country(spark, location, expected):
    df = spark.createDataFrame([(location,)], "location string")
    assert T.with_country(df).first().country == expected
    assert df.select(T.country_of("location")).first()[0] == expected


def test_clean_text(spark):
    # Texts made up for the test.
    got = apply(
        spark,
        T.clean_text,
        ["RT @bob: START now https://t.co/Ab1 #btc", "ARTIST ART", "hi @x_y ok", "@a hello", "I love Bitcoin! It's amazing", "éRT x"],
    )
    assert got == ["Foo now btc", "IST", "hi Foo ok", "hello", "I love Bitcoin! Its amazing", "RT x"]


def test_sentences(spark):
    got = apply(spark, T.sentences, ["Foo good work! The build is slow.", "", "!!!", "no end", "a. . b!"])
    assert got == [["Foo good work!", "The build is slow."], [], [], ["no end"], ["a.", ".", "b!"]]


def lexicon(spark, max_inline=SE.MAX_INLINE_LEXICON):
    df = spark.createDataFrame(TEST_LEXICON, "token string, valence int")
    return SE.Lexicon(df, max_inline=max_inline)


@pytest.mark.parametrize("inline", [True, False])
def test_message_sentiment_forms_agree(spark, inline):
    # Post texts made up for the test, with their expected scores.
    texts = [
        ("RT @desk_1: good work! The build is slow.", 1.875),
        ("Great release, very fast.", 4.0),
        ("Bad outage again! Awful, slow support.", 17 / 37),
        ("Nothing new today.", 2.0),
        ("See https://x.test/a?b=1 for the good news", 3.0),
        ("@ops hello there", 2.0),
        ("", 2.0),
        ("!!!", 2.0),
        ("good great fast love good", 4.0),
        ("bad awful slow bad.", 0.0),
    ]
    df = spark.createDataFrame(
        [("t", 0, i, t) for i, (t, _) in enumerate(texts)], "topic string, shard int, log_offset long, text string"
    )
    lex = lexicon(spark, max_inline=1000 if inline else 0)
    assert lex.inline is inline
    got = {r.log_offset: (r.sentiment, r.sentiment_type) for r in SE.message_sentiment(df, lex, ["topic", "shard", "log_offset"]).collect()}
    for i, (_, want) in enumerate(texts):
        assert math.isclose(got[i][0], want, abs_tol=1e-12), (texts[i], got[i])


def test_lexicon_normalisation(spark):
    df = spark.createDataFrame([("Superb ", 3), ("superb", 1), ("not", None), (" fine", 1)], "token string, valence int")
    got = {r.token: r.valence for r in SE.normalize_lexicon(df).collect()}
    assert got == {"superb": 3, "not": 0, "fine": 1}


def test_weighted_mean(spark):
    # Classes 3 and 2 with lengths 10 and 15: (3 * 10 + 2 * 15) / 25 = 2.4; no sentence gives 2.0.
    v, empty = spark.range(1).select(
        SE._weighted_score(F.lit(3.0 * 10 + 2.0 * 15), F.lit(25.0)),
        SE._weighted_score(F.lit(0.0), F.lit(0.0)),
    ).first()
    assert math.isclose(v, 2.4) and empty == 2.0


def test_sentiment_label(spark):
    got = apply(spark, S.sentiment_label, [0.99, 1.0, 2.0, 3.0, 4.0, 5.0, float("nan"), -1.0, None], "double")
    assert got == ["VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE", "UNKNOWN", "UNKNOWN", "VERY_NEGATIVE", "UNKNOWN"]


@pytest.mark.parametrize(
    "f,s,m,want,want_clamped",
    [(1, 2, 0, 0.28, 0.28), (10, 2, 0, 0.366491106, 0.366491106), (100, 2, 0, 0.64, 0.64), (100, 4, 1, 0.85, 0.85),
     (4, 0, -1, 0.11, 0.11), (625, 4, 0, 1.0, 0.7), (1, 0, -10, 0.0, 0.0)],
)
def test_trend_score(spark, f, s, m, want, want_clamped):
    row = spark.range(1).select(
        S.trend_score(F.lit(f), F.lit(float(s)), F.lit(float(m))).alias("a"),
        S.trend_score(F.lit(f), F.lit(float(s)), F.lit(float(m)), clamp_frequency=True).alias("b"),
    ).first()
    assert math.isclose(row.a, want, abs_tol=1e-9) and math.isclose(row.b, want_clamped, abs_tol=1e-9)


@pytest.mark.parametrize(
    "v,m,want",
    [(0.6, 0.2, "EMERGING_POSITIVE"), (0.6, -0.2, "EMERGING_DECLINING"), (0.6, 0.05, "RISING"), (0.6, 0.1, "RISING"),
     (0.2, 0.0, "NEUTRAL"), (-0.2, 0.0, "NEUTRAL"), (-0.3, 9.0, "FALLING"), (0.05, 0.01, "STABLE"),
     (0.05, 0.05, "NEUTRAL"), (0.1, 0.0, "NEUTRAL"), (1.0, 0.0, "RISING")],
)
def test_trend_type(spark, v, m, want):
    assert spark.range(1).select(S.trend_type(F.lit(v), F.lit(m))).first()[0] == want


def test_strength_and_small_formulas(spark):
    r = spark.range(1).select(
        S.trend_strength(F.lit(50), F.lit(4.0), F.lit(1.0)).alias("a"),
        S.trend_strength(F.lit(500), F.lit(2.0), F.lit(0.0)).alias("b"),
        S.zscore(F.lit(5.0), F.lit(3.0), F.lit(2.0)).alias("z1"),
        S.zscore(F.lit(5.0), F.lit(3.0), F.lit(0.0)).alias("z0"),
        S.min_max_normalize(F.lit(5.0), F.lit(0.0), F.lit(10.0)).alias("n1"),
        S.min_max_normalize(F.lit(7.0), F.lit(7.0), F.lit(7.0)).alias("n2"),
        S.sentiment_divergence(F.lit(4.0), F.lit(1.0)).alias("d"),
    ).first()
    assert math.isclose(r.a, 0.8) and math.isclose(r.b, 0.4)
    assert (r.z1, r.z0, r.n1, r.n2, r.d) == (1.0, 0.0, 0.5, 0.5, 1.5)


def cells_df(spark, key, freqs, start=1000, step=15):
    rows = [(start + i * step, key[0], key[1], f, 2.0 * f, 2.0) for i, f in enumerate(freqs)]
    return spark.createDataFrame(rows, "timestamp long, hashtag string, country string, frequency int, sum_sentiment double, sentiment_score double")


@pytest.mark.parametrize(
    "freqs,v,m",
    [([10, 20, 50], [1.0, 1.0, 1.5], [0.0, 0.0, 0.5]), ([8, 4, 4], [1.0, -0.5, 0.0], [0.0, -1.5, 0.5])],
)
def test_velocity_momentum(spark, freqs, v, m):
    got = MO.velocity_momentum(cells_df(spark, ("#a", "X"), freqs)).orderBy("timestamp").collect()
    assert [r.trend_velocity for r in got] == v
    assert [r.trend_momentum for r in got] == m


def test_history_consistency_zscore_ema(spark):
    cells = cells_df(spark, ("#a", "X"), [1, 2, 3, 4, 5, 6, 20]).unionByName(cells_df(spark, ("#b", "X"), [10, 20], start=1000, step=90))
    hist = {(r.hashtag, r.timestamp): r.history for r in MO.recent_history(MO.with_velocity_momentum(cells)).collect()}
    last = hist[("#a", 1090)]
    assert [h.frequency for h in last] == [3, 4, 5, 6, 20] and last[-1].timestamp == 1090
    cons = {(r.hashtag, r.timestamp): r.consistency for r in MO.with_consistency(cells).collect()}
    assert cons[("#a", 1000)] == 0.2 and cons[("#a", 1060)] == 1.0 and cons[("#b", 1090)] == 0.2
    z = {(r.hashtag, r.timestamp): r.zscore for r in MO.with_zscore(cells).collect()}
    assert z[("#a", 1015)] == 0.0 and z[("#b", 1090)] == 0.0
    assert math.isclose(z[("#a", 1090)], (20 - 4.0) / math.sqrt(2.5))
    ema = {(r.hashtag, r.timestamp): r.ema for r in MO.ema_frequency(cells, 0.3, partitions=3).collect()}
    assert ema[("#b", 1000)] == 10.0 and math.isclose(ema[("#b", 1090)], 13.0)


def test_ema_carries_across_batches(spark):
    # One long key forces several Arrow batches within one partition.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        freqs = [(i * 37) % 11 + 1 for i in range(100)]
        cells = cells_df(spark, ("#long", "X"), freqs).unionByName(cells_df(spark, ("#z", "Y"), [5, 1, 9]))
        got = {r.timestamp: r.ema for r in MO.ema_frequency(cells, 0.3, partitions=2).filter("hashtag = '#long'").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    e = None
    for i, f in enumerate(freqs):
        e = float(f) if e is None else 0.3 * f + 0.7 * e
        assert math.isclose(got[1000 + 15 * i], e, rel_tol=1e-12)


def trend_row(ts, tag, country, score, f=1, s=2.0, v=1.0, m=0.0):
    return (ts, tag, s, None, country, f, v, m, score)


def rows_df(spark, rows):
    return spark.createDataFrame(rows, TREND_RESULT)


def test_dedup_and_merge(spark):
    a = rows_df(spark, [trend_row(15, "#a", "X", 0.5, f=2), trend_row(15, "#a", "X", 0.5, f=3), trend_row(30, "#b", "Y", 0.1)])
    got = {(r.timestamp, r.hashtag): r.frequency for r in TR.dedup_trend_rows(a).collect()}
    assert got == {(15, "#a"): 3, (30, "#b"): 1}
    existing = rows_df(spark, [trend_row(15, "#a", "X", 0.1), trend_row(45, "#c", "Z", 0.2)])
    update = rows_df(spark, [trend_row(15, "#a", "X", 0.9), trend_row(60, "#d", "Z", 0.3)])
    merged = TR.merge_trend_rows(existing, update)
    once = sorted((r.timestamp, r.hashtag, r.trend_score) for r in merged.collect())
    assert once == [(15, "#a", 0.9), (45, "#c", 0.2), (60, "#d", 0.3)]
    twice = sorted((r.timestamp, r.hashtag, r.trend_score) for r in TR.merge_trend_rows(merged, update).collect())
    assert twice == once


def test_top_k_and_leaderboard(spark):
    rows = rows_df(
        spark,
        [trend_row(15, "#a", "X", 0.9), trend_row(30, "#a", "X", 0.9), trend_row(15, "#b", "X", 0.95),
         trend_row(15, "#c", "Y", 0.4), trend_row(15, "#d", "X", 0.6), trend_row(30, "#e", "X", 0.7)],
    )
    top = [(r.rank, r.hashtag, r.timestamp) for r in SV.top_trends_overall(rows, k=3).orderBy("rank").collect()]
    assert top == [(1, "#b", 15), (2, "#a", 15), (3, "#a", 30)]
    board = [(r.country, r.rank, r.hashtag, r.best_timestamp) for r in SV.country_leaderboard(rows).orderBy("country", "rank").collect()]
    assert board == [("X", 1, "#b", 15), ("X", 2, "#a", 15), ("X", 3, "#e", 30), ("Y", 1, "#c", 15)]
    console = [(r.timestamp, r.rank, r.hashtag) for r in SV.console_top_trends(rows).orderBy("timestamp", "rank").collect()]
    assert console == [(15, 1, "#b"), (15, 2, "#a"), (15, 3, "#d"), (30, 1, "#a"), (30, 2, "#e")]
    recent = SV.recent_trends(rows, span_seconds=10).collect()
    assert {r.timestamp for r in recent} == {30}


def test_detection_quality(spark):
    key = "timestamp long, hashtag string, country string"
    detected = spark.createDataFrame([(1, "a", "X"), (2, "a", "X"), (3, "a", "X"), (4, "b", "X")], key)
    actual = spark.createDataFrame([(1, "a", "X"), (2, "a", "X"), (3, "a", "X"), (5, "a", "X"), (6, "a", "X"), (6, "a", "X")], key)
    r = R.detection_quality(detected, actual).first()
    assert (r.detected, r.actual, r.matched) == (4, 5, 3)
    assert math.isclose(r.precision, 0.75) and math.isclose(r.recall, 0.6) and math.isclose(r.f1, 2 * 0.75 * 0.6 / 1.35)
    none = R.detection_quality(detected.limit(0), actual).first()
    assert (none.precision, none.recall, none.f1) == (0.0, 0.0, 0.0)


def test_sample_is_stable_and_near_fraction(spark):
    df = spark.range(20000).select(F.lit("t").alias("topic"), (F.col("id") % 3).cast("int").alias("shard"), F.col("id").alias("log_offset"))
    a = SV.sample_records(df, 0.1)
    n = a.count()
    assert abs(n - 2000) <= 4 * math.sqrt(0.09 * 20000) + 1
    assert sorted(r.log_offset for r in a.collect()) == sorted(r.log_offset for r in SV.sample_records(df.repartition(7), 0.1).collect())


def test_ingest_job_writes_and_reports(spark, sf0001, tmp_path):
    from trendlab.plans import batch
    from trendlab.plans.ingest_job import run_ingest_job

    out = str(tmp_path / "messages")
    report = run_ingest_job(spark, f"{sf0001}/feed_posts.parquet", out, keywords_path=f"{sf0001}/track_keywords.parquet")
    assert report.messages_sent == batch.publish_posts(spark, sf0001).count()
    assert report.send_rate.agg(F.sum("messages")).first()[0] == report.messages_sent
    by_param = run_ingest_job(spark, f"{sf0001}/feed_posts.parquet", str(tmp_path / "m2"), keywords="quorvex, Launch")
    assert 0 < by_param.messages_sent <= report.messages_sent


def test_trend_job_appends_unless_reset(spark, sf0001, tmp_path):
    from trendlab.plans import trend_job
    from trendlab.sources.tables import table_path

    out = str(tmp_path / "results")
    args = (table_path(sf0001, "topic_messages"), table_path(sf0001, "sentiment_lexicon"), out)
    first = trend_job.run_trend_job(spark, *args, show=False).count()
    assert trend_job.run_trend_job(spark, *args, show=False).count() == 2 * first
    assert trend_job.run_trend_job(spark, *args, reset_output=True, show=False).count() == first


def test_model_scorer_with_failures(spark):
    # Texts and model made up for the test.
    def made_up_model():
        # A made-up sentence model for the test: 4 with "good", 0 with "bad",
        # else 2; it raises on any sentence containing "boom".
        def model(sentences):
            if any("boom" in s for s in sentences):
                raise RuntimeError("model failure")
            return [4 if "good" in s else 0 if "bad" in s else 2 for s in sentences]

        return model

    texts = ["good day. bad day!", "good", "", "boom goes the model.", "bad bad", "!!!"]
    df = spark.createDataFrame([("t", 0, i, t) for i, t in enumerate(texts)], "topic string, shard int, log_offset long, text string")
    scorer = SE.model_scorer(made_up_model)
    got = {r.log_offset: (r.sentiment, r.sentiment_type) for r in SE.message_sentiment_with_model(df, scorer, ["topic", "shard", "log_offset"]).collect()}
    assert math.isclose(got[0][0], (4 * 9 + 0 * 8) / 17)
    assert got[1] == (4.0, "VERY_POSITIVE") and got[2] == (2.0, "NEUTRAL")
    assert got[3] == (2.0, "NEUTRAL") and got[4] == (0.0, "VERY_NEGATIVE") and got[5] == (2.0, "NEUTRAL")


def test_quarantine_table(spark, sf0001, tmp_path):
    from trendlab.plans import batch

    rejected = batch.rejected_messages(spark, sf0001)
    out = str(tmp_path / "quarantine")
    M.write_quarantine(rejected, out)
    back = spark.read.parquet(out)
    assert sorted(map(tuple, back.select("topic", "shard", "log_offset", "reason").collect())) == sorted(
        map(tuple, rejected.collect())
    )
    assert {d.name for d in tmp_path.joinpath("quarantine").iterdir() if d.is_dir()} <= {
        "reason=null_value", "reason=no_separator", "reason=no_text", "reason=no_hashtag"
    }
