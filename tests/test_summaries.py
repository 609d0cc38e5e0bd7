"""Stored summaries against exact figures, and local trends against a plain version."""

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from trendlab.operators import frequent
from trendlab.operators import messages as M
from trendlab.plans import batch
from trendlab.sources.tables import Tables


def _within_error(lags, percentile, value):
    lags = sorted(lags)
    rank, off = math.ceil(percentile / 100 * len(lags)), math.ceil(0.005 * len(lags))
    return lags[max(rank - off, 1) - 1] <= value <= lags[min(rank + off, len(lags)) - 1]


def test_percentiles_of_any_range(spark, sf001):
    posts = Tables(spark, sf001).feed_posts().select("post_id", F.unix_micros("created_at"), F.unix_micros("received_at")).distinct().collect()
    first = min(created for _, created, _ in posts) // 3_600_000_000 * 3600
    ranges = [(first, first + 3600), (first, first + 10 * 3600), (first + 7200, first + 80 * 3600), (first - 86400, first)]
    by_range = batch.latency_over_ranges(spark, sf001, spark.createDataFrame(ranges, "from_ts long, to_ts long")).collect()
    days = batch.latency_over_ranges(spark, sf001).collect()
    assert len(by_range) == 3 and sum(r.posts for r in days) == len(posts)
    for r in by_range + days:
        lags = [(received - created) / 1e6 for _, created, received in posts if r.from_ts <= created // 1_000_000 < r.to_ts]
        assert r.posts == len(lags)
        assert all(_within_error(lags, p, r[f"p{p}_lag"]) for p in (50, 95, 99))


def test_top_hashtags_after_each_day(spark, sf001):
    mentions = M.mentions(Tables(spark, sf001).topic_messages()).select(F.unix_micros("ts"), "hashtag").collect()
    got = batch.top_hashtags_to_date(spark, sf001).collect()
    for day in {r.run_date for r in got}:
        so_far = Counter(tag for ts, tag in mentions if ts // 86_400_000_000 <= (day - dt.date(1970, 1, 1)).days)
        listed = {r.hashtag: r.mentions for r in got if r.run_date == day}
        allowed = math.ceil(0.001 * so_far.total())
        assert len(listed) == 10 and all(abs(n - so_far[tag]) <= allowed for tag, n in listed.items())
        assert max(n for tag, n in so_far.items() if tag not in listed) <= min(so_far[t] for t in listed) + 2 * allowed


def test_a_full_summary_stays_within_its_error(spark):
    summary, seen = spark.createDataFrame([], frequent.SUMMARY), Counter()
    for run in range(4):
        rows = [(f"#{k}",) for k in range(60) for _ in range(1 + 200 // (1 + (k * (run + 1)) % 60))]
        seen.update(tag for (tag,) in rows)
        added = frequent.add_mentions(summary, spark.createDataFrame(rows, "hashtag string"), counters=20)
        summary = spark.createDataFrame(added.collect(), frequent.SUMMARY)
    counts = {r.hashtag: r.mentions for r in summary.collect()}
    assert len(counts) <= 20
    assert all(0 <= seen[tag] - counts.get(tag, 0) <= seen.total() / 20 for tag in seen)


def test_local_trends_equal_the_plain_ones(spark, sf0001):
    rows = M.mentions(Tables(spark, sf0001).topic_messages()).select(F.date_format("ts", "yyyy-MM-dd"), "country", "hashtag").collect()
    cell, country, tag, day = (Counter(key(*r) for r in rows) for key in (lambda *r: r, lambda d, c, t: (d, c), lambda d, c, t: (d, t), lambda d, c, t: d))
    want = {}
    for (d, c, t), n in cell.items():
        scaled = n * day[d] - tag[d, t] * country[d, c]
        if scaled > 0:
            want.setdefault((d, c), []).append((-scaled, t.encode(), t, n))
    want = {(d, c, i, t, n) for (d, c), found in want.items() for i, (_, _, t, n) in enumerate(sorted(found)[:10], 1)}
    got = batch.local_trends(spark, sf0001).collect()
    assert {(str(r.day), r.country, r["rank"], r.hashtag, r.mentions) for r in got} == want and len(got) == len(want)
    assert all(abs(r.surplus - (r.mentions - r.expected)) < 1e-9 for r in got)
