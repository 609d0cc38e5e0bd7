"""The results table: trend rows of every run, batch or stream, in one layout.

Rows lie in ``hour=<epoch seconds>/run=<name>`` folders, the hour being that of
the window end. A range of hours is read without touching the others. A run,
or a micro-batch of a stream, that is written again replaces only what it wrote
before, so a retry never doubles rows. Several runs may store a row for the
same window; all of them stay, told apart by their run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from trendlab.operators.trends import to_result_schema
from trendlab.plans.workspace import new_run_dir
from trendlab.schema import CELL_KEY, TREND_COLUMNS, TREND_RESULT

STORED = StructType([*TREND_RESULT.fields, StructField("run_date", DateType()), StructField("hour", LongType()), StructField("run", StringType())])
#: What a trend row says of its window, hashtag and country.
VALUES = [c for c in TREND_COLUMNS if c not in CELL_KEY]
#: What late records change; sentiment may also differ in its last digits, by the order of addition.
MEASURED = ["frequency", "trend_velocity", "trend_momentum"]


def _hour() -> Column:
    return F.floor(F.col("timestamp") / 3600).cast("long") * 3600


def _write(stored: DataFrame, path: str) -> None:
    """Replace the (hour, run) folders that ``stored`` has rows for; rows of an hour meet in few tasks, which write few files."""
    writer = stored.select(*STORED.names).hint("rebalance", "hour").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("hour", "run").parquet(path)


def reset_results(spark: SparkSession, path: str) -> None:
    """Empty the results table."""
    spark.createDataFrame([], STORED).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def write_results(rows: DataFrame, path: str, reset_output: bool = False, run: str | None = None, run_date: dt.date | None = None) -> None:
    """Append the trend rows of a run; ``reset_output`` empties the table first.

    ``run`` names the run (default: a new name) and ``run_date`` its day
    (default: today, UTC). Writing a run again replaces its rows of the same hours.
    """
    if reset_output:
        reset_results(rows.sparkSession, path)
    day = run_date or dt.datetime.now(dt.timezone.utc).date()
    out = to_result_schema(rows).withColumns({"run_date": F.lit(day), "hour": _hour(), "run": F.lit(run or uuid.uuid4().hex)})
    _write(out, path)


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(STORED).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORED)


def read_results(spark: SparkSession, path: str, since: int | None = None, until: int | None = None, with_run: bool = False) -> DataFrame:
    """The trend rows of all runs with ``since <= timestamp < until``, reading only the folders of those hours.

    Filters on the columns reach the scan. ``with_run`` adds ``run_date`` in
    front. A table that nothing was written to is empty.
    """
    rows = _stored_rows(spark, path)
    if since is not None:
        rows = rows.where((F.col("hour") >= since // 3600 * 3600) & (F.col("timestamp") >= since))
    if until is not None:
        rows = rows.where((F.col("hour") < until) & (F.col("timestamp") < until))
    return rows.select(*["run_date"] * with_run, *TREND_COLUMNS)


def merge_results(spark: SparkSession, path: str, update: DataFrame, compared: Sequence[str] = VALUES) -> DataFrame:
    """Bring the results table up to date with the rows of ``update``, and tell what became of each row.

    A row of ``update`` takes the place of the stored one with its window end,
    hashtag and country if they differ in a column of ``compared``, and is added
    where there is none; other stored rows stay. Only folders with a difference are
    written, each as a whole, so a merge that breaks off can be run again, and
    one that is repeated changes nothing. Returns the rows of the table in the
    hours of ``update`` with ``change``: 'added', 'changed' or 'kept'.
    """
    run = f"merge-{uuid.uuid4().hex}"
    folder = new_run_dir(spark, "merged-results")
    new = to_result_schema(update).withColumn("hour", _hour())
    new.write.parquet(f"{folder}/update")
    new = spark.read.parquet(f"{folder}/update")
    hours = [r["hour"] for r in new.select("hour").distinct().toLocalIterator()]
    old = _stored_rows(spark, path).where(F.col("hour").isin(hours))

    key = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ("hour", *CELL_KEY)]
    is_old, is_new = F.col("o.run").isNotNull(), F.col("n.hour").isNotNull()
    differs = ~F.lit(True)
    for c in compared:
        differs |= ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    change = F.when(~is_old, "added").when(is_new & differs, "changed").otherwise("kept")
    today = F.lit(dt.datetime.now(dt.timezone.utc).date())
    own = {"run_date": F.coalesce("o.run_date", today), "hour": F.coalesce("o.hour", "n.hour"), "run": F.coalesce("o.run", F.lit(run))}
    merged = old.alias("o").join(new.alias("n"), key, "full_outer").select(
        change.alias("change"),
        *(F.when(change == "kept", F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in TREND_COLUMNS),
        *(c.alias(name) for name, c in own.items()),
    )
    merged.write.parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    touched = merged.where("change <> 'kept'").select("hour", "run").distinct()
    _write(merged.join(touched, ["hour", "run"], "left_semi"), path)
    return merged.select(*TREND_COLUMNS, "change")
