"""Fixed schemas of the inputs and of the trend result table.

Inputs are read with these declared schemas instead of inferring them, so a
file with an unexpected layout fails at read time rather than deep inside a
job, and streaming readers (which require a schema) share the same source of
truth as batch readers.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED_POSTS = StructType(
    [
        StructField("post_id", LongType()),
        StructField("created_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("lang", StringType()),
        StructField("user_id", LongType()),
        StructField("screen_name", StringType()),
        StructField("user_location", StringType()),
        StructField("text", StringType()),
        StructField("hashtags", ArrayType(StringType())),
    ]
)

TOPIC_MESSAGES = StructType(
    [
        StructField("topic", StringType()),
        StructField("shard", IntegerType()),
        StructField("log_offset", LongType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("broker_ts", TimestampType()),
    ]
)

TRACK_KEYWORDS = StructType(
    [StructField("keyword", StringType()), StructField("priority", IntegerType())]
)

SENTIMENT_LEXICON = StructType(
    [StructField("token", StringType()), StructField("valence", IntegerType())]
)

TAG_PAIRS = StructType(
    [
        StructField("pair_id", LongType()),
        StructField("hashtag_a", StringType()),
        StructField("hashtag_b", StringType()),
    ]
)

EMERGING_LABELS = StructType(
    [
        StructField("label_id", LongType()),
        StructField("window_end", LongType()),
        StructField("hashtag", StringType()),
        StructField("country", StringType()),
    ]
)

LABELLED_SENTENCES = StructType(
    [
        StructField("sentence_id", LongType()),
        StructField("sentence", StringType()),
        StructField("class", IntegerType()),
    ]
)

# The result row of the trend job: names, order and types are part of the
# output contract (all nullable), so downstream readers can rely on them.
TREND_RESULT = StructType(
    [
        StructField("timestamp", LongType()),
        StructField("hashtag", StringType()),
        StructField("sentiment_score", DoubleType()),
        StructField("sentiment_type", StringType()),
        StructField("country", StringType()),
        StructField("frequency", IntegerType()),
        StructField("trend_velocity", DoubleType()),
        StructField("trend_momentum", DoubleType()),
        StructField("trend_score", DoubleType()),
    ]
)

TREND_COLUMNS = [f.name for f in TREND_RESULT.fields]

# A topic record is identified by these three columns; replayed copies share them.
RECORD_KEY = ["topic", "shard", "log_offset"]

# A trend cell is identified by its window end and its tag and country.
CELL_KEY = ["timestamp", "hashtag", "country"]
