"""The trend job, batch form: topic records to trend rows, and the results table.

``trend_momentum`` builds the logical plan

    scan(topic records) -> decode -> keep messages with location and text
    -> per message: country, sentiment, normalised tags (narrow)
    -> drop replayed copies (hash aggregate)
    -> explode tags -> sliding window cells (partial + final aggregate)
    -> velocity / momentum per hashtag and country (one sort per key)
    -> label and score

and leaves the physical choices to Catalyst. ``run_trend_job`` adds what a
production run does around it: write the fixed-schema results table (empty
it first only when asked), and print the best rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.operators import messages as M
from trendlab.operators import observations as O
from trendlab.operators import serve
from trendlab.operators import trends as TR
from trendlab.operators import windows as W
from trendlab.operators.sentiment import Lexicon
from trendlab.plans import results
from trendlab.sources import tables

DAY_MICROS = 86_400_000_000


@dataclass(frozen=True)
class TrendParams:
    window_seconds: int = W.WINDOW_SECONDS
    slide_seconds: int = W.SLIDE_SECONDS
    clamp_frequency: bool = False
    tags: M.TagRules = M.TagRules()


def cells(
    raw: DataFrame,
    lexicon: Lexicon,
    topics: str | list[str] | None = None,
    params: TrendParams = TrendParams(),
) -> DataFrame:
    obs = O.tag_observations(raw, lexicon, topics, rules=params.tags)
    return W.sliding_cells(obs, params.window_seconds, params.slide_seconds)


def trend_momentum(
    raw: DataFrame,
    lexicon: Lexicon,
    topics: str | list[str] | None = None,
    params: TrendParams = TrendParams(),
) -> DataFrame:
    """Trend rows (fixed nine-column schema) of the raw topic records.

    ``lexicon`` may also be a scorer from ``sentiment.model_scorer``.
    """
    return TR.trend_rows(cells(raw, lexicon, topics, params), params.clamp_frequency)


def run_trend_job(
    spark: SparkSession,
    topic_path: str,
    lexicon_path: str,
    output_path: str,
    topics: str | list[str] | None = None,
    reset_output: bool = False,
    params: TrendParams = TrendParams(),
    show: bool = True,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Compute trend rows, write them to ``output_path`` and show the best ones.

    Records that give no tag observation go to ``quarantine_path``, if given,
    with the reason. Returns the results table as written (read back, so later
    use does not recompute the job).
    """
    raw = tables.read_topic_messages(spark, topic_path)
    lexicon = Lexicon(tables.read_sentiment_lexicon(spark, lexicon_path))
    rows = trend_momentum(raw, lexicon, topics, params)
    results.write_results(rows, output_path, reset_output)
    if quarantine_path:
        M.write_quarantine(M.rejected_messages(M.read_topic_records(raw, topics)), quarantine_path)
    written = results.read_results(spark, output_path)
    if show:
        serve.show_top_trends(written)
    return written


def by_day(raw: DataFrame) -> Iterator[tuple[dt.date, DataFrame]]:
    """The records of each UTC day, in day order; the bounds of a day reach the scan."""
    day = F.floor(F.unix_micros("broker_ts") / F.lit(DAY_MICROS))
    for (number,) in raw.select(day.alias("day")).where("day IS NOT NULL").distinct().orderBy("day").toLocalIterator():
        start, end = (F.timestamp_micros(F.lit(n * DAY_MICROS)) for n in (number, number + 1))
        yield dt.date(1970, 1, 1) + dt.timedelta(days=number), raw.where((F.col("broker_ts") >= start) & (F.col("broker_ts") < end))


def run_by_day(raw: DataFrame, lexicon: Lexicon, output_path: str, params: TrendParams = TrendParams()) -> None:
    """The trend job once per UTC day of the records, in day order, each run over its day alone.

    Every run starts without history and appends to the results table. It is
    named after its day, so a day that is run again replaces its rows.
    """
    for date, records in by_day(raw):
        rows = trend_momentum(records, lexicon, params=params)
        results.write_results(rows, output_path, run=f"day-{date}", run_date=date)
