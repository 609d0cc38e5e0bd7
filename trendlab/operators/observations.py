"""Tag observations: one row per hashtag occurrence of a kept message.

Each kept message is reduced, inside its own row, to the few columns the
trend job needs (time, country, sentiment and its tag list); replayed copies
are removed after that reduction, so the shuffle that removes them carries
those columns rather than the raw message text. Tags are exploded last.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlab.functions import scoring as S
from trendlab.functions import text as T
from trendlab.operators import messages as M
from trendlab.operators.sentiment import Lexicon, message_sentiment
from trendlab.schema import RECORD_KEY

Dedup = Callable[[DataFrame], DataFrame]


def message_facts(kept: DataFrame, lexicon: Lexicon, rules: M.TagRules = M.TagRules()) -> DataFrame:
    """Per kept message: ts, country, sentiment and its normalised tags.

    The sentiment label is derived later, after copies are removed, so the
    shuffle does not carry it.
    """
    scored = message_sentiment(kept, lexicon, RECORD_KEY)
    return T.with_country(scored).select(
        *RECORD_KEY,
        "ts",
        "country",
        "sentiment",
        rules.tags().alias("tags"),
    )


def distinct_message_facts(
    records: DataFrame, lexicon: Lexicon, dedup: Dedup = M.dedup_records, rules: M.TagRules = M.TagRules()
) -> DataFrame:
    """``message_facts`` of the distinct kept records of decoded ``records``.

    With an in-row lexicon or a scorer, and on streams, the facts are computed before copies are removed
    (narrow work, smaller shuffle); with the join form the copies are removed
    first, as that form groups by record.
    """
    kept = M.kept_messages(records)
    if records.isStreaming or getattr(lexicon, "inline", True):
        return dedup(message_facts(kept, lexicon, rules))
    return message_facts(dedup(kept), lexicon, rules)


_TAGS_TYPE = "array<struct<token_pos:int,hashtag:string>>"


def explode_observations(facts: DataFrame) -> DataFrame:
    """One row per tag occurrence of each message.

    The explode input is an expression, not the bare column: for a bare
    column Catalyst would add a "has tags" filter and push it, with the whole
    tag-extraction expression, below the de-duplication, computing the tags
    twice to drop the few messages that have none.
    """
    return facts.select(
        *RECORD_KEY,
        "ts",
        "country",
        "sentiment",
        F.explode(F.coalesce(F.col("tags"), F.array().cast(_TAGS_TYPE))).alias("t"),
    ).select(
        *RECORD_KEY,
        F.col("t.token_pos").alias("token_pos"),
        "ts",
        F.col("t.hashtag").alias("hashtag"),
        "sentiment",
        S.sentiment_label("sentiment").alias("sentiment_type"),
        "country",
    )


def tag_observations(
    raw: DataFrame,
    lexicon: Lexicon,
    topics: str | list[str] | None = None,
    dedup: Dedup = M.dedup_records,
    rules: M.TagRules = M.TagRules(),
) -> DataFrame:
    """Observations of the raw topic records of the chosen topics."""
    records = M.decode_records(M.select_topics(raw, topics))
    return explode_observations(distinct_message_facts(records, lexicon, dedup, rules))
