"""Physical plan shapes that matter on large inputs."""

import re

from trendlab.operators import serve as SV
from trendlab.plans import batch, results


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_trend_job_prunes_scan_and_shuffles_compact_rows(spark, sf001):
    df = batch.trend_momentum_batch(spark, sf001)
    plan = plan_text(df)
    scan = re.search(r"ReadSchema: struct<([^>]*)>", formatted(spark, df))
    assert scan and "msg_key" not in scan.group(1)
    # Copy removal is a hash aggregate (no sort of all records) and the plan has
    # at most: a spread of a single-split scan, the cell aggregate, the per-key sort.
    assert "SortAggregate" not in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) <= 3
    assert "Expand" in plan  # each observation to its four windows before the partial aggregate


def test_partial_aggregation_before_cell_shuffle(spark, sf001):
    plan = plan_text(batch.sliding_cells(spark, sf001))
    assert "partial_count" in plan and "partial_sum" in plan


def test_per_group_top_k_limits_before_shuffle(spark, sf001):
    for df in (batch.console_top_trends(spark, sf001), batch.country_leaderboard(spark, sf001)):
        # One group limit on each side of the exchange: partial, then final.
        assert plan_text(df).count("WindowGroupLimit") >= 2


def test_feed_filters_reach_the_scan(spark, sf001):
    fmt = formatted(spark, batch.language_filter(spark, sf001))
    assert re.search(r"PushedFilters: \[.*EqualTo\(lang,en\)", fmt)


def test_results_table_filters_are_pushed(spark, sf0001, tmp_path):
    out = str(tmp_path / "results")
    results.write_results(batch.trend_momentum_batch(spark, sf0001), out, reset_output=True)
    usa = SV.country_trends(results.read_results(spark, out), "USA")
    fmt = formatted(spark, usa)
    assert re.search(r"PushedFilters: \[.*EqualTo\(country,USA\)", fmt)
    assert usa.count() == SV.country_trends(batch.trend_momentum_batch(spark, sf0001), "USA").count()


def test_spread_only_small_split_scans(spark, tmp_path):
    from trendlab.sources.tables import spread_by_key

    cores = spark.sparkContext.defaultParallelism
    one = str(tmp_path / "one")
    many = str(tmp_path / "many")
    spark.range(1000).coalesce(1).write.parquet(one)
    spark.range(1000).repartition(cores * 2).write.parquet(many)
    small = spread_by_key(spark.read.parquet(one), ["id"])
    big_scan = spark.read.parquet(many)
    big = spread_by_key(big_scan, ["id"])
    assert "hashpartitioning(id" in plan_text(small).replace(" ", "")
    assert big is big_scan
    assert small.count() == 1000
