"""Topic records to messages: decode, split, tags, countries, cleaned text.

Input is the raw topic table (``topic, shard, log_offset, msg_key, msg_value,
broker_ts``) or a stream with the same columns. Every step here is narrow
(per record); the only shuffle is the removal of replayed copies, which are
exact copies of a record and are therefore removed with a hash-based
``distinct`` rather than a sort-based first-row aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlab.functions import text as T
from trendlab.schema import RECORD_KEY


def parse_topics(topics: str | list[str] | None) -> list[str] | None:
    """Topic names from a comma-separated list, each stripped; None means all."""
    if topics is None:
        return None
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    return [n.strip() for n in names if n is not None]


def select_topics(raw: DataFrame, topics: str | list[str] | None = None) -> DataFrame:
    """Records of the chosen topics (pushed down to the scan); unknown names select nothing."""
    names = parse_topics(topics)
    if names is None:
        return raw
    return raw.filter(F.col("topic").isin(names))


def decode_records(raw: DataFrame) -> DataFrame:
    """Key and value bytes decoded as UTF-8 (U+FFFD for malformed bytes); ts = broker time."""
    return raw.select(
        *RECORD_KEY,
        T.decode_utf8("msg_key").alias("key"),
        T.decode_utf8("msg_value").alias("value"),
        F.col("broker_ts").alias("ts"),
    )


def dedup_records(df: DataFrame) -> DataFrame:
    """One row per record: replayed copies of a record are exact copies.

    ``distinct`` plans as a hash aggregate with a map-side partial step, so
    copies landing in the same input split never reach the shuffle, and no
    sort of the whole record stream is needed.
    """
    return df.distinct()


def read_topic_records(raw: DataFrame, topics: str | list[str] | None = None) -> DataFrame:
    """Distinct decoded records of the chosen topics."""
    return dedup_records(decode_records(select_topics(raw, topics)))


def with_message_parts(records: DataFrame) -> DataFrame:
    """Adds ``location``, ``text`` and the flag ``kept`` (both parts present)."""
    parts = T.message_parts("value")
    return (
        records.withColumn("_parts", parts)
        .withColumn("kept", T.message_is_kept("value"))
        .withColumn("location", T.message_location("_parts"))
        .withColumn("text", T.message_text("_parts"))
        .drop("_parts")
    )


def kept_messages(records: DataFrame) -> DataFrame:
    """Records whose value splits into a location part and a text part."""
    return with_message_parts(records).filter("kept").drop("kept")


def decode_messages(records: DataFrame) -> DataFrame:
    """Kept records with their location and text parts."""
    return kept_messages(records).select(
        *RECORD_KEY, "value", "location", "text", "ts"
    )


def tag_array(value_col="value"):
    """Hashtag tokens of a whole wire value with their 0-based token positions.

    Returns an array of ``struct(token_pos, raw_tag)``; the location part is
    included, as the message is scanned whole.
    """
    tokens = T.message_tokens(value_col)
    indexed = F.transform(tokens, lambda t, i: F.struct(i.alias("token_pos"), t.alias("raw_tag")))
    return F.filter(indexed, lambda s: T.is_hashtag_token(s["raw_tag"]))


@dataclass(frozen=True)
class TagRules:
    """Which hashtags of a message count, and under which spelling.

    By default the whole message is searched, the location included, and tags
    keep their case. ``text_only`` leaves the location out, ``any_case`` counts
    all spellings of a tag as its lower-case one, and ``drop_empty`` ignores
    tags that have no ASCII letter or digit.
    """

    text_only: bool = False
    any_case: bool = False
    drop_empty: bool = False

    def tags(self) -> Column:
        """The normalised tags of a kept message: an array of ``struct(token_pos, hashtag)``."""
        spelling = F.lower if self.any_case else lambda tag: tag
        found = F.transform(
            tag_array("text" if self.text_only else "value"),
            lambda s: F.struct(s["token_pos"].cast("int").alias("token_pos"), T.normalize_hashtag(spelling(s["raw_tag"])).alias("hashtag")),
        )
        return F.filter(found, lambda s: s["hashtag"].rlike("[A-Za-z0-9]")) if self.drop_empty else found


def mentions(raw: DataFrame, rules: TagRules = TagRules()) -> DataFrame:
    """One row per hashtag occurrence of the raw topic records: (ts, country, hashtag)."""
    kept = T.with_country(kept_messages(decode_records(raw)))
    facts = dedup_records(kept.select(*RECORD_KEY, "ts", "country", rules.tags().alias("tags")))
    # An expression to explode, as in ``observations.explode_observations``: the tags are then taken out once.
    return facts.select("ts", "country", F.explode(F.coalesce("tags.hashtag", F.array().cast("array<string>"))).alias("hashtag"))


def extract_hashtags(kept: DataFrame) -> DataFrame:
    """One row per hashtag token occurrence, raw as written."""
    return kept.select(*RECORD_KEY, F.explode(tag_array("value")).alias("t")).select(
        *RECORD_KEY,
        F.col("t.token_pos").cast("int").alias("token_pos"),
        F.col("t.raw_tag").alias("raw_tag"),
    )


def normalize_hashtags(tags: DataFrame) -> DataFrame:
    return tags.withColumn("hashtag", T.normalize_hashtag("raw_tag"))


def parse_country(kept: DataFrame) -> DataFrame:
    return T.with_country(kept.select(*RECORD_KEY, "location"))


def clean_text(kept: DataFrame) -> DataFrame:
    return kept.select(*RECORD_KEY, T.clean_text("text").alias("cleaned"))


def rejected_messages(records: DataFrame, with_time: bool = False) -> DataFrame:
    """Records that give no tag observation, with the first reason that holds.

    ``null_value``: no value; ``no_separator``: the separator is missing;
    ``no_text``: the separator is there but a part is missing;
    ``no_hashtag``: a kept message without any tag token. ``with_time``
    also keeps the record's broker time ``ts``.
    """
    parted = with_message_parts(records)
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.col("value").contains(T.SEPARATOR), "no_separator")
        .when(~F.col("kept"), "no_text")
        .when(F.size(tag_array("value")) == 0, "no_hashtag")
    )
    cols = [*RECORD_KEY, "ts"] if with_time else RECORD_KEY
    return parted.select(*cols, reason.alias("reason")).filter(F.col("reason").isNotNull())


def write_quarantine(rejected: DataFrame, path: str, mode: str = "append") -> None:
    """Persist rejected records for inspection, partitioned by reason."""
    rejected.write.mode(mode).partitionBy("reason").parquet(path)
