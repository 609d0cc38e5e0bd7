"""Writes that must give the same table when repeated."""

import glob
import os

from trendlab import schema
from trendlab.plans import batch, results
from trendlab.streaming import jobs


def test_replayed_micro_batch_overwrites_its_output(spark, sf0001, tmp_path):
    rows = batch.trend_momentum_batch(spark, sf0001).limit(50)
    out = str(tmp_path / "sink")
    write = jobs.idempotent_parquet_writer(out)
    write(rows, 0)
    write(rows, 1)
    write(rows, 1)  # batch 1 delivered again after a failure
    back = jobs.read_stream_output(spark, out, schema.TREND_RESULT)
    assert back.count() == 2 * rows.count()


def test_merge_changes_only_what_differs(spark, sf0001, tmp_path):
    existing = batch.trend_momentum_batch(spark, sf0001, "social.posts.retry")
    update = batch.trend_momentum_batch(spark, sf0001, "social.posts")
    path = str(tmp_path / "results")
    results.write_results(existing, path)
    far = spark.createDataFrame([(15, "#a", 2.0, "NEUTRAL", "X", 1, 1.0, 0.0, 0.3)], schema.TREND_RESULT)
    results.write_results(far, path)
    results.merge_results(spark, path, update)
    merged = results.read_results(spark, path).where("timestamp > 15")
    keys = merged.select(*schema.CELL_KEY)
    assert keys.count() == keys.distinct().count()
    assert merged.count() == update.count() + existing.join(update.select(*schema.CELL_KEY), schema.CELL_KEY, "left_anti").count()
    assert merged.intersect(update).count() == update.distinct().count()

    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/*/*/part-*")}
    again = results.merge_results(spark, path, update)
    assert {r.change for r in again.select("change").distinct().collect()} == {"kept"}
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{path}/*/*/part-*")} == before


def test_a_merge_keeps_the_other_runs_of_an_hour(spark, tmp_path):
    row = lambda tag, frequency: spark.createDataFrame([(3615, tag, 2.0, "NEUTRAL", "X", frequency, 1.0, 0.0, 0.3)], schema.TREND_RESULT)
    path = str(tmp_path / "results")
    results.write_results(row("#a", 1), path, run="first")
    results.write_results(row("#b", 1), path, run="second")
    changes = results.merge_results(spark, path, row("#b", 2).union(row("#c", 1)))
    assert {(r.hashtag, r.frequency, r.change) for r in changes.collect()} == {("#a", 1, "kept"), ("#b", 2, "changed"), ("#c", 1, "added")}
    assert {(r.hashtag, r.frequency) for r in results.read_results(spark, path).collect()} == {("#a", 1), ("#b", 2), ("#c", 1)}
