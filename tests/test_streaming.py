"""Streaming jobs against their batch form, with restarts from a checkpoint."""

import datetime as dt
import glob
import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trendlab import schema
from trendlab.operators import ingest
from trendlab.operators.sentiment import Lexicon
from trendlab.plans import batch, results, trend_job
from trendlab.sources.tables import Tables
from trendlab.streaming import jobs
from trendlab.streaming import sources as SRC
from trendlab.streaming.state import VelocityProcessor

KEY = ["timestamp", "hashtag", "country"]


def stage_parts(spark, tables_dir, out, parts):
    """Write the topic table in file order as ``parts`` files with increasing file times."""
    raw = Tables(spark, tables_dir, spread=False).topic_messages().withColumn("_o", F.monotonically_increasing_id())
    raw.repartitionByRange(parts, "_o").sortWithinPartitions("_o").drop("_o").write.parquet(out)
    files = sorted(glob.glob(os.path.join(out, "part-*.parquet")))
    base = time.time() - 100
    for i, f in enumerate(files):
        os.utime(f, (base + i, base + i))
    return files


def max_epoch(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/topic_messages.parquet").select(F.max(F.unix_seconds("broker_ts"))).first()[0]


def as_dict(rows, cols):
    return {tuple(r[k] for k in KEY): tuple(r[c] for c in cols) for r in rows}


def assert_rows_equal(got, want, cols):
    assert set(got) == set(want)
    for k in got:
        for a, b in zip(got[k], want[k]):
            assert (a == b) if not isinstance(a, float) else abs(a - b) < 1e-9, (k, got[k], want[k])


@pytest.fixture(scope="module")
def rocks(spark):
    jobs.use_rocksdb_state(spark)


def test_trend_stream_equals_batch_on_closed_windows(spark, sf0001, rocks):
    got_df = jobs.trend_momentum_stream(spark, sf0001)
    limit = max_epoch(spark, sf0001) - 60
    want = batch.trend_momentum_batch(spark, sf0001).filter(F.col("timestamp") < limit)
    cols = [c for c in schema.TREND_COLUMNS if c not in KEY]
    got = as_dict(got_df.filter(F.col("timestamp") < limit).collect(), cols)
    assert_rows_equal(got, as_dict(want.collect(), cols), cols)
    assert got_df.filter(F.col("timestamp") > limit).count() == 0
    assert got_df.count() == got_df.select(*KEY).distinct().count()


def test_texts_of_a_single_file_are_scored_on_all_cores(spark, sf0001, tmp_path, rocks):
    """Records are dealt out before they are scored, and not a second time to remove copies."""
    t = Tables(spark, sf0001)
    cells = jobs.stream_cells(SRC.topic_file_stream(spark, t.path("topic_messages")), Lexicon(t.sentiment_lexicon()))
    query = jobs.run_stream(cells, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    plan = query._jsq.streamingQuery().lastExecution().executedPlan().toString()
    below = plan[plan.index("StreamingDeduplicate") :]
    assert below.count("Exchange hashpartitioning") == 1
    assert "tags" in below[: below.index("Exchange hashpartitioning")] and "tags" not in below[below.index("Exchange hashpartitioning") :]


def test_stream_counts_equal_batch(spark, sf0001):
    got = {r.window_end: r.messages for r in jobs.stream_message_counts(spark, sf0001).collect()}
    limit = max_epoch(spark, sf0001) - 60
    want = {r.window_end: r.messages for r in batch.messages_per_batch(spark, sf0001).collect() if r.window_end < limit}
    assert {k: v for k, v in got.items() if k < limit} == want
    assert all(k <= limit for k in got)


def test_velocity_state_survives_restart(spark, sf0001, tmp_path, rocks):
    """Run on half the files, stop, resume on the rest: same as one run over all."""
    src = str(tmp_path / "input")
    files = stage_parts(spark, sf0001, src, 4)
    lex = Lexicon(Tables(spark, sf0001).sentiment_lexicon())
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")

    staging = str(tmp_path / "feed")
    os.makedirs(staging)
    for f in files[:2]:
        os.link(f, os.path.join(staging, os.path.basename(f)))
    raw = SRC.topic_file_stream(spark, staging)
    jobs.run_stream(jobs.stream_trend_rows(raw, lex), out, cp)
    first = jobs.read_stream_output(spark, out, schema.TREND_RESULT).count()
    for f in files[2:]:
        os.link(f, os.path.join(staging, os.path.basename(f)))
    raw = SRC.topic_file_stream(spark, staging)
    jobs.run_stream(jobs.stream_trend_rows(raw, lex), out, cp)
    resumed = jobs.read_stream_output(spark, out, schema.TREND_RESULT)

    once_out = str(tmp_path / "once")
    jobs.run_stream(jobs.stream_trend_rows(SRC.topic_file_stream(spark, src), lex), once_out, str(tmp_path / "cp2"))
    once = jobs.read_stream_output(spark, once_out, schema.TREND_RESULT)
    cols = [c for c in schema.TREND_COLUMNS if c not in KEY]
    assert 0 < first < resumed.count()
    assert_rows_equal(as_dict(resumed.collect(), cols), as_dict(once.collect(), cols), cols)


class Handle:
    """Map state in memory."""

    def __init__(self):
        self.kept = {}

    def getMapState(self, *_):
        return self

    def exists(self):
        return bool(self.kept)

    def getValue(self, key):
        return self.kept.get(key)

    def updateValue(self, key, value):
        self.kept[key] = value


def test_many_keys_share_a_group_of_the_velocity_state():
    handle, processor = Handle(), VelocityProcessor()
    processor.init(handle)
    cells = [(15 * t, f"#{k}", country, 1 + (t * k) % 5) for t in range(1, 9) for k in range(4) for country in ("X", None)]
    got = {}
    for batch_cells in (cells[:24], cells[24:25], cells[25:]):
        rows = pd.DataFrame([(*c, 2.0, 2.0) for c in reversed(batch_cells)], columns=["timestamp", "hashtag", "country", "frequency", "sum_sentiment", "sentiment_score"])
        for out in processor.handleInputRows((0,), iter([rows[:5], rows[5:]]), None):
            got |= {(r.timestamp, r.hashtag, None if pd.isna(r.country) else r.country): (r.trend_velocity, r.trend_momentum) for r in out.itertuples()}
    want, last = {}, {}
    for t, tag, country, f in cells:
        before = last.get((tag, country))
        v = (f - before[0]) / before[0] if before else 1.0
        want[t, tag, country] = (v, v - before[1] if before else 0.0)
        last[tag, country] = (f, v)
    assert got == want and handle.kept == last


def test_publish_stream_equals_batch(spark, sf0001):
    got = {r.post_id: (r.key, r.value) for r in jobs.publish_posts_stream(spark, sf0001).collect()}
    want = {r.post_id: (r.key, r.value) for r in batch.publish_posts(spark, sf0001).collect()}
    assert got == want


def test_dedup_stream_keeps_first_copy(spark, tmp_path):
    rows = [(15 * i, f"#t{i % 3}", 2.0, "NEUTRAL", "X", 1, 1.0, 0.0, 0.3) for i in range(1, 40)]
    df = spark.createDataFrame(rows, schema.TREND_RESULT)
    src = str(tmp_path / "rows")
    for copy in range(2):
        part = df.withColumn("event_time", F.timestamp_seconds("timestamp")).coalesce(1)
        part.write.mode("append").parquet(src)
    files = sorted(glob.glob(os.path.join(src, "part-*.parquet")), key=os.path.getmtime)
    for i, f in enumerate(files):
        os.utime(f, (time.time() - 100 + i, time.time() - 100 + i))
    struct = schema.StructType(schema.TREND_RESULT.fields + [schema.StructField("event_time", schema.TimestampType())])
    stream = SRC.file_stream(spark, src, struct, max_files_per_trigger=1)
    out = str(tmp_path / "out")
    jobs.run_stream(jobs.dedup_trend_stream(stream).drop("event_time"), out, str(tmp_path / "cp"))
    got = jobs.read_stream_output(spark, out, schema.TREND_RESULT)
    assert got.count() == len(rows) == got.select(*KEY).distinct().count()


def test_batch_and_stream_runs_share_the_results_table(spark, sf0001, tmp_path, rocks, capsys):
    t = Tables(spark, sf0001)
    raw = SRC.topic_file_stream(spark, t.path("topic_messages"))
    out = str(tmp_path / "results")
    old = spark.createDataFrame([(15, "#old", 2.0, "NEUTRAL", "X", 1, 1.0, 0.0, 0.3)], schema.TREND_RESULT)
    results.write_results(old, out)
    run = lambda checkpoint, **options: jobs.run_trend_stream(
        spark, raw, Lexicon(t.sentiment_lexicon()), out, str(tmp_path / checkpoint), available_now=True, **options
    )
    run("first", reset_output=True)
    n = results.read_results(spark, out).count()
    assert n == jobs.trend_momentum_stream(spark, sf0001).count() and "#old" not in capsys.readouterr().out
    results.write_results(old, out)
    assert results.read_results(spark, out).count() == n + 1
    run("second", show_top=False)  # another query appends, whatever its batch numbers
    assert results.read_results(spark, out).count() == 2 * n + 1


def test_replayed_batch_of_trend_rows_replaces_its_own(spark, tmp_path):
    rows = spark.createDataFrame([(3600 * h + 15, "#a", 2.0, "NEUTRAL", "X", 1, 1.0, 0.0, 0.3) for h in range(3)] * 2, schema.TREND_RESULT)
    write = jobs.results_writer(str(tmp_path))
    for batch_id in (0, 1, 1):
        write(rows, batch_id)
    assert results.read_results(spark, str(tmp_path)).count() == 2 * 3  # rows repeated within a batch count once


def test_trend_rows_are_cached_only_to_be_shown(spark, tmp_path, monkeypatch, capsys):
    rows = spark.createDataFrame([(15, "#a", 2.0, "NEUTRAL", "X", 1, 1.0, 0.0, 0.9)], schema.TREND_RESULT)
    cached, persist = [], type(rows).persist
    monkeypatch.setattr(type(rows), "persist", lambda df, *a: cached.append(df) or persist(df, *a))
    jobs.results_writer(str(tmp_path))(rows, 0)
    assert not cached
    jobs.results_writer(str(tmp_path), show_top=True)(rows, 0)
    assert len(cached) == 1 and "#a" in capsys.readouterr().out and results.read_results(spark, str(tmp_path)).count() == 1


def test_publish_stream_survives_restart(spark, sf0001, tmp_path):
    """Half the feed files, stop, the rest: each qualifying post once, none lost."""
    t = Tables(spark, sf0001, spread=False)
    src = str(tmp_path / "feed_parts")
    ordered = t.feed_posts().withColumn("_o", F.monotonically_increasing_id())
    ordered.repartitionByRange(4, "_o").sortWithinPartitions("_o").drop("_o").write.parquet(src)
    files = sorted(glob.glob(os.path.join(src, "part-*.parquet")))
    staging = str(tmp_path / "feed")
    os.makedirs(staging)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    base = time.time() - 100
    for step in (files[:2], files[2:]):
        for i, f in enumerate(step):
            dst = os.path.join(staging, os.path.basename(f))
            os.link(f, dst)
            os.utime(dst, (base + files.index(f), base + files.index(f)))
        posts = SRC.feed_file_stream(spark, staging)
        jobs.run_stream(posts, out, cp, writer=jobs.publish_writer(out, t.track_keywords()))
    got = jobs.read_stream_output(spark, out, jobs._PUBLISHED).select("post_id", "key", "value")
    want = batch.publish_posts(spark, sf0001).select("post_id", "key", "value")
    assert got.count() == got.select("post_id").distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_publishing_reads_only_the_hours_of_a_batch(spark, tmp_path):
    post = lambda i, hour: (i, dt.datetime(2026, 3, 2, hour), dt.datetime(2026, 3, 2, hour), "en", 1, "a", None, f"tracked {i} #a", ["a"])
    out = str(tmp_path / "messages")
    write = jobs.publish_writer(out, "tracked")
    for hour in range(6):
        write(spark.createDataFrame([post(hour, hour)], schema.FEED_POSTS), hour)
    write(spark.createDataFrame([post(2, 2), post(9, 2)], schema.FEED_POSTS), 6)  # an old post again, and a late one
    assert sorted(r.post_id for r in jobs.read_stream_output(spark, out, jobs._PUBLISHED).collect()) == [0, 1, 2, 3, 4, 5, 9]
    hour = int(dt.datetime(2026, 3, 2, 2, tzinfo=dt.timezone.utc).timestamp())
    read = jobs.published_in(spark, out, [hour, hour + 86400])
    assert {f.split("/hour=")[1].split("/")[0] for f in read.inputFiles()} == {str(hour)}


def test_feed_to_trends_equals_the_trend_job_on_published_posts(spark, sf0001, tmp_path):
    sent = []
    cols = [c for c in schema.TREND_COLUMNS if c not in KEY]
    got = as_dict(jobs.feed_to_trends(spark, sf0001, run_dir=str(tmp_path / "run")).collect(), cols)
    records = ingest.published_records(batch.publish_posts(spark, sf0001))
    want = trend_job.trend_momentum(records, Lexicon(Tables(spark, sf0001).sentiment_lexicon()))
    assert_rows_equal(got, as_dict(want.collect(), cols), cols)
    again = jobs.feed_to_trends(spark, sf0001, run_dir=str(tmp_path / "run"))
    assert again.count() == len(got) > 0
    assert jobs.feed_to_trends(spark, sf0001, keywords="no such word anywhere").isEmpty()
    feed = SRC.feed_file_stream(spark, Tables(spark, sf0001).path("feed_posts"))
    jobs.run_ingest_stream(
        feed, Tables(spark, sf0001).track_keywords(), str(tmp_path / "m"), str(tmp_path / "c"), available_now=True, send=lambda m: sent.append(m.count())
    )
    assert sum(sent) == batch.publish_posts(spark, sf0001).count()
