"""Jobs against the DuckDB SQL that states their result, on the sf0.01 tables."""

import datetime as dt
import math

import duckdb
import pytest

from trendlab.plans import batch

TABLES = ["feed_posts", "topic_messages", "track_keywords", "sentiment_lexicon", "tag_pairs", "emerging_labels"]

CASES = [
    ("language_filter", "english_posts"),
    ("tagged_posts_filter", "tagged_posts"),
    ("default_location", "post_locations"),
    ("encode_messages", "wire_messages"),
    ("keyword_filter", "keyword_matches"),
    ("publish_posts", "published_messages"),
    ("send_rate", "hourly_send_rate"),
    ("keyword_volume", "hourly_keyword_volume"),
    ("messages_per_batch", "records_per_interval"),
]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, duck, sf001, job, sql):
    df = getattr(batch, job)(spark, sf001)
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    res = duck.execute(batch.reference_sql(sql))
    cols = [d[0] for d in res.description]
    assert cols == df.columns
    want = sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want
