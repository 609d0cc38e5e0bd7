"""Batch jobs over a folder of tables, one function per report or dataset.

Every function takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``feed_posts.parquet``, ``topic_messages.parquet``, ``track_keywords.parquet``,
``sentiment_lexicon.parquet``, ``tag_pairs.parquet`` and
``emerging_labels.parquet``, and returns a DataFrame (a lazy plan; nothing
runs until the caller acts on it). Parameters keep their documented
defaults; the operator modules take them as arguments.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.functions import scoring as S
from trendlab.functions import text as T
from trendlab.functions.text import strip_control
from trendlab.operators import authorship as A
from trendlab.operators import ingest as I
from trendlab.operators import local
from trendlab.operators import messages as M
from trendlab.operators import momentum as MO
from trendlab.operators import observations as O
from trendlab.operators import reports as R
from trendlab.operators import sentiment as SE
from trendlab.operators import serve as SV
from trendlab.operators import topics
from trendlab.operators import trends as TR
from trendlab.operators import windows as W
from trendlab.plans import forecast, model, summaries
from trendlab.plans import trend_job as TJ
from trendlab.plans.results import read_results
from trendlab.plans.workspace import checkpoint_root, new_run_dir
from trendlab.schema import RECORD_KEY
from trendlab.sources.tables import Tables


_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what a job returns, over the tables as views by name.

    Kept as ``sql/<name>.sql`` beside this module, for the jobs whose result
    plain SQL can state exactly; tests compare the jobs with it.
    """
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


# ---- ingest side (feed posts) ------------------------------------------------


def hashtag_authorship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each hashtag's posts come from one account or from repeated texts."""
    return A.hashtag_authorship(Tables(spark, tables_dir).feed_posts())


def hashtag_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags grouped into topics by how often posts carry them together."""
    return topics.hashtag_topics(Tables(spark, tables_dir).feed_posts())


def language_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English feed posts, one row per post."""
    return I.language_filter(Tables(spark, tables_dir).feed_posts(), "en")


def keyword_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed posts mentioning a tracked keyword, with the keywords found."""
    t = Tables(spark, tables_dir)
    return I.keyword_filter(t.feed_posts(), t.track_keywords())


def tagged_posts_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed posts carrying at least one hashtag entity, with the entity count."""
    return I.tagged_posts(Tables(spark, tables_dir).feed_posts())


def default_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location string of every post, 'UNKNOWN' when the profile has none."""
    return I.default_location(Tables(spark, tables_dir).feed_posts())


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post as a keyed location-plus-text wire message."""
    return I.encode_messages(Tables(spark, tables_dir).feed_posts())


def publish_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest job's messages: English, tracked-keyword, tagged posts."""
    t = Tables(spark, tables_dir)
    return I.publish_posts(t.feed_posts(), t.track_keywords())


def send_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published messages per hour of arrival and their rate per second."""
    t = Tables(spark, tables_dir)
    return I.send_rate(I.qualifying_posts(t.feed_posts(), t.track_keywords()))


def ingest_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly write-to-arrival delay of posts: mean, maximum, ~95th percentile."""
    return I.ingest_latency(Tables(spark, tables_dir).feed_posts())


def keyword_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly English posts per tracked keyword."""
    t = Tables(spark, tables_dir)
    return I.keyword_volume(t.feed_posts(), t.track_keywords())


def post_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published posts per country label of their location."""
    t = Tables(spark, tables_dir)
    return I.post_country_counts(I.qualifying_posts(t.feed_posts(), t.track_keywords()))


# ---- topic records to messages -------------------------------------------------


def _records(spark: SparkSession, tables_dir: str, topics=None) -> DataFrame:
    return M.read_topic_records(Tables(spark, tables_dir).topic_messages(), topics)


def _lexicon(spark: SparkSession, tables_dir: str) -> SE.Lexicon:
    return SE.Lexicon(Tables(spark, tables_dir).sentiment_lexicon())


def read_topic_messages(spark: SparkSession, tables_dir: str, topics=None) -> DataFrame:
    """Distinct records of the chosen topics (default all), key and value as text."""
    return _records(spark, tables_dir, topics)


def sample_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About one record in ten, chosen by record identity only."""
    return SV.sample_records(_records(spark, tables_dir), 0.1)


def messages_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per 15-second interval of broker time."""
    return W.interval_counts(_records(spark, tables_dir).select("ts"))


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that give no tag observation, with the reason."""
    return M.rejected_messages(_records(spark, tables_dir))


def hourly_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per hour of broker time and reason."""
    return R.hourly_rejections(M.rejected_messages(_records(spark, tables_dir), with_time=True))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records with location and text parts."""
    return M.decode_messages(_records(spark, tables_dir))


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hashtag token occurrences of the kept messages."""
    return M.extract_hashtags(M.kept_messages(_records(spark, tables_dir)))


def normalize_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hashtag tokens with their normalised form."""
    return M.normalize_hashtags(M.extract_hashtags(M.kept_messages(_records(spark, tables_dir))))


def parse_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country label of every kept message."""
    return M.parse_country(M.kept_messages(_records(spark, tables_dir)))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text part of every kept message."""
    return M.clean_text(M.kept_messages(_records(spark, tables_dir)))


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of every cleaned message text with their lengths."""
    return SE.split_sentences(M.clean_text(M.kept_messages(_records(spark, tables_dir))), RECORD_KEY)


def sentence_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon class 0..4 of every sentence."""
    sents = split_sentences(spark, tables_dir)
    return SE.sentence_sentiment(sents, _lexicon(spark, tables_dir), RECORD_KEY)


def message_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length-weighted sentiment 0..4 of every kept message, with its label."""
    kept = M.kept_messages(_records(spark, tables_dir))
    return SE.message_sentiment(kept, _lexicon(spark, tables_dir), RECORD_KEY).select(
        *RECORD_KEY, "sentiment", "sentiment_type"
    )


def message_sentiment_lexicon_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message_sentiment`` in the form used for large lexicons: words joined to the lexicon.

    Same rows as ``message_sentiment``; words are exploded, joined to the
    lexicon (broadcast while it is under the size bound) and summed back per
    sentence and message.
    """
    t = Tables(spark, tables_dir)
    kept = M.kept_messages(_records(spark, tables_dir))
    lexicon = SE.Lexicon(t.sentiment_lexicon(), max_inline=0)
    return SE.message_sentiment(kept, lexicon, RECORD_KEY).select(
        *RECORD_KEY, "sentiment", "sentiment_type"
    )


def tag_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hashtag occurrence: time, tag, sentiment, label, country."""
    return O.tag_observations(Tables(spark, tables_dir).topic_messages(), _lexicon(spark, tables_dir))


def tag_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions, messages, mean sentiment and countries per hashtag."""
    return R.tag_sentiment_summary(tag_observations(spark, tables_dir))


def hashtag_sentiment_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mentions, mean sentiment and positive share per hashtag."""
    return R.hashtag_sentiment_timeline(tag_observations(spark, tables_dir))


def trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected mentions of each active hashtag in the following hour, for the last day."""
    hour = T.hour_start("ts").alias("hour_start")
    return forecast.trend_forecast(M.mentions(Tables(spark, tables_dir).topic_messages()).groupBy(hour, "hashtag").agg(F.count("*").alias("mentions")))


def local_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and day, the ten hashtags it uses most beyond their worldwide popularity."""
    found = M.mentions(Tables(spark, tables_dir).topic_messages())
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("ts") / F.lit(TJ.DAY_MICROS)).cast("int"))
    return local.local_trends(found.select(day.alias("day"), "country", "hashtag"))


def top_hashtags_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each day of records, the ten most mentioned hashtags so far."""
    return summaries.top_hashtags_by_day(Tables(spark, tables_dir).topic_messages(), new_run_dir(spark, "frequent-hashtags"))


def latency_over_ranges(spark: SparkSession, tables_dir: str, ranges: DataFrame | None = None) -> DataFrame:
    """Percentiles of the write-to-arrival delay per range of hours (default: every day), from stored hourly summaries."""
    path = f"{new_run_dir(spark, 'latency-summaries')}/hours"
    summaries.store_lag_summaries(Tables(spark, tables_dir).feed_posts(), path)
    return summaries.lag_percentiles_of(spark, path, ranges)


def sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly kept messages per sentiment label."""
    kept = M.kept_messages(_records(spark, tables_dir))
    return R.sentiment_distribution(SE.message_sentiment(kept, _lexicon(spark, tables_dir), RECORD_KEY))


def country_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly kept messages, observations and distinct hashtags per country."""
    records = M.decode_records(Tables(spark, tables_dir).topic_messages())
    facts = O.distinct_message_facts(records, _lexicon(spark, tables_dir))
    return R.country_message_counts(facts)


# ---- windows and per-key metrics -------------------------------------------------


def sliding_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations and sentiment per 60 s window sliding by 15 s, tag and country."""
    return TJ.cells(Tables(spark, tables_dir).topic_messages(), _lexicon(spark, tables_dir))


def sliding_cells_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sliding cells computed through 15-second panes (same rows as sliding_cells)."""
    obs = O.tag_observations(Tables(spark, tables_dir).topic_messages(), _lexicon(spark, tables_dir))
    return W.sliding_cells_by_panes(obs).select(
        "timestamp", "hashtag", "country", "frequency", "sum_sentiment", "sentiment_score"
    )


def velocity_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth rate and its change per cell against the key's previous cell."""
    return MO.velocity_momentum(sliding_cells(spark, tables_dir))


def recent_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key's last five measurements up to every cell."""
    return MO.recent_history(MO.with_velocity_momentum(sliding_cells(spark, tables_dir)))


def trend_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite score in [0, 1] per cell."""
    return TR.trend_scores(sliding_cells(spark, tables_dir))


def trend_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-way trend type per cell from velocity and momentum."""
    vm = MO.with_velocity_momentum(sliding_cells(spark, tables_dir))
    return SV.with_trend_type(vm).select(
        "timestamp", "hashtag", "country", "trend_velocity", "trend_momentum", "trend_type"
    )


def tag_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the last five slides in which the key had a cell."""
    return MO.with_consistency(sliding_cells(spark, tables_dir)).select(
        "timestamp", "hashtag", "country", "consistency"
    )


def trend_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength in [0, 1] from frequency, sentiment polarity and consistency."""
    c = MO.with_consistency(sliding_cells(spark, tables_dir))
    return c.select(
        "timestamp",
        "hashtag",
        "country",
        S.trend_strength("frequency", "sentiment_score", "consistency").alias("strength"),
    )


def sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label of every cell's mean sentiment."""
    return sliding_cells(spark, tables_dir).select(
        "timestamp",
        "hashtag",
        "country",
        "sentiment_score",
        S.sentiment_label("sentiment_score").alias("sentiment_type"),
    )


def normalize_pair_tag(c):
    """A pair tag stripped of blanks, with a leading '#' added when missing.

    Null or empty (after stripping) gives null, so such pairs drop out.
    """
    t = strip_control(c)
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("string"))
        .when(t.startswith("#"), t)
        .otherwise(F.concat(F.lit("#"), t))
    )


def sentiment_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment divergence of listed hashtag pairs in the same window and country.

    The pairs list is joined to the cells once per side; the cells are never
    paired with each other, so the work grows with the listed pairs only.
    """
    t = Tables(spark, tables_dir)
    pairs = (
        t.tag_pairs()
        .select(
            normalize_pair_tag("hashtag_a").alias("hashtag_a"),
            normalize_pair_tag("hashtag_b").alias("hashtag_b"),
        )
        .filter(F.col("hashtag_a").isNotNull() & F.col("hashtag_b").isNotNull())
        .distinct()
    )
    return divergence_of_pairs(sliding_cells(spark, tables_dir), pairs)


def divergence_of_pairs(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sentiment divergence per listed pair, window end and country.

    The pairs are unpivoted to (tag, pair, side); each cell joins that small
    table once (a tag paired with itself plays both sides), and the two
    sides meet in one aggregate per (pair, timestamp, country). Cells are
    read once and never joined to each other.
    """
    sides = pairs.select(
        "hashtag_a",
        "hashtag_b",
        F.explode(
            F.array(
                F.struct(F.col("hashtag_a").alias("hashtag"), F.lit("a").alias("side")),
                F.struct(F.col("hashtag_b").alias("hashtag"), F.lit("b").alias("side")),
            )
        ).alias("r"),
    ).select("hashtag_a", "hashtag_b", "r.hashtag", "r.side")
    roles = cells.select("hashtag", "timestamp", "country", "sentiment_score").join(sides, "hashtag")
    met = roles.groupBy("hashtag_a", "hashtag_b", "timestamp", "country").agg(
        F.max(F.when(F.col("side") == "a", F.col("sentiment_score"))).alias("sentiment_a"),
        F.max(F.when(F.col("side") == "b", F.col("sentiment_score"))).alias("sentiment_b"),
    )
    return met.filter(F.col("sentiment_a").isNotNull() & F.col("sentiment_b").isNotNull()).select(
        "hashtag_a",
        "hashtag_b",
        "timestamp",
        "country",
        "sentiment_a",
        "sentiment_b",
        S.sentiment_divergence("sentiment_a", "sentiment_b").alias("divergence"),
    )


def ema_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponential moving average (alpha 0.3) of frequency along each key."""
    return MO.ema_frequency(sliding_cells(spark, tables_dir), 0.3)


def frequency_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-score of frequency against the previous five cells of the key."""
    return MO.with_zscore(sliding_cells(spark, tables_dir)).select(
        "timestamp", "hashtag", "country", "frequency", "zscore"
    )


def spike_alerts(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Cells whose frequency z-score reaches the threshold."""
    return frequency_zscore(spark, tables_dir).filter(F.col("zscore") >= threshold)


# ---- trend rows and reports over them ---------------------------------------------


def trend_momentum_batch(spark: SparkSession, tables_dir: str, topics=None) -> DataFrame:
    """The trend job's rows: one per window end, hashtag and country."""
    t = Tables(spark, tables_dir)
    return TJ.trend_momentum(t.topic_messages(), _lexicon(spark, tables_dir), topics)


def own_scorer_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend rows with the learned sentence classifier as scorer in place of the lexicon."""
    return TJ.trend_momentum(Tables(spark, tables_dir).topic_messages(), model.sentence_scorer(spark, tables_dir))


def merged_tag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend rows with all spellings of a hashtag counted together, from message texts only."""
    t = Tables(spark, tables_dir)
    rules = M.TagRules(text_only=True, any_case=True, drop_empty=True)
    return TJ.trend_momentum(t.topic_messages(), _lexicon(spark, tables_dir), params=TJ.TrendParams(tags=rules))


def trend_results_history(spark: SparkSession, tables_dir: str, from_ts: int | None = None, to_ts: int | None = None) -> DataFrame:
    """The stored results of daily runs of the trend job, whole or for ``from_ts <= timestamp < to_ts``."""
    path = new_run_dir(spark, "results-history")
    TJ.run_by_day(Tables(spark, tables_dir).topic_messages(), _lexicon(spark, tables_dir), path)
    return read_results(spark, path, from_ts, to_ts, with_run=True)


def worldwide_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend rows per window end and hashtag over all countries."""
    return TR.worldwide_rollup(sliding_cells(spark, tables_dir))


def normalized_trend_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score min-max normalised among the rows of each window end."""
    return SV.normalized_trend_score(trend_momentum_batch(spark, tables_dir))


def strong_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend rows scoring above 0.5."""
    return SV.strong_trends(trend_momentum_batch(spark, tables_dir))


def emerging_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend rows with momentum above 0.5."""
    return SV.emerging_trends(trend_momentum_batch(spark, tables_dir))


def country_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend rows of the USA."""
    return SV.country_trends(trend_momentum_batch(spark, tables_dir), "USA")


def recent_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend rows of the last 30 minutes before the latest window end.

    The trend rows are used twice (their latest window end, then the
    filter), so they are checkpointed once to the shared checkpoint folder
    instead of being computed twice.
    """
    checkpoint_root(spark)
    return SV.recent_trends(trend_momentum_batch(spark, tables_dir).checkpoint())


def top_trends_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best trend rows."""
    return SV.top_trends_overall(trend_momentum_batch(spark, tables_dir))


def country_top_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best trend rows of the USA."""
    return SV.country_top_trends(trend_momentum_batch(spark, tables_dir), "USA")


def country_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the three hashtags with the best peak score."""
    return SV.country_leaderboard(trend_momentum_batch(spark, tables_dir))


def worldwide_top_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best worldwide trend rows."""
    return SV.worldwide_top_trends(worldwide_rollup(spark, tables_dir))


def trend_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Life span and peak of every hashtag and country."""
    return SV.trend_lifecycle(trend_momentum_batch(spark, tables_dir))


def trend_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of each trend type per window end."""
    return SV.trend_type_counts(trend_type(spark, tables_dir))


def console_top_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window end, the ten best rows above 0.5."""
    return SV.console_top_trends(trend_momentum_batch(spark, tables_dir))


def detection_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of EMERGING_POSITIVE cells against analyst labels."""
    detected = trend_type(spark, tables_dir).filter(F.col("trend_type") == "EMERGING_POSITIVE")
    labels = Tables(spark, tables_dir).emerging_labels().select(
        F.col("window_end").alias("timestamp"), "hashtag", "country"
    )
    return R.detection_quality(detected, labels)
