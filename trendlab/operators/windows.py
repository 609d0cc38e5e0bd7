"""Event-time window aggregates: sliding trend cells and per-interval counts.

Both use Spark's ``window()`` so the same definition runs on a batch table
and on a stream with a watermark (where a window is emitted once, when it is
closed). The aggregates are partial + final hash aggregates: a hot hashtag
is pre-summed in every input split before the shuffle, so it does not skew
the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_SECONDS = 60
SLIDE_SECONDS = 15
COUNT_INTERVAL_SECONDS = 15


def sliding_cells(
    observations: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    keys: tuple[str, ...] = ("hashtag", "country"),
) -> DataFrame:
    """Observation count and sentiment sum per sliding window, hashtag and country.

    Window ends are epoch multiples of the slide; an observation at ``ts``
    belongs to every window with ``end - window <= ts < end``. ``timestamp``
    is the window end in epoch seconds.
    """
    w = F.window("ts", f"{window_seconds} seconds", f"{slide_seconds} seconds")
    return (
        observations.groupBy(w.alias("w"), *keys)
        .agg(
            F.count(F.lit(1)).cast("int").alias("frequency"),
            F.sum("sentiment").alias("sum_sentiment"),
        )
        .select(
            F.unix_seconds(F.col("w.end")).alias("timestamp"),
            *keys,
            "frequency",
            "sum_sentiment",
            (F.col("sum_sentiment") / F.col("frequency")).alias("sentiment_score"),
        )
    )


def sliding_cells_by_panes(
    observations: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    keys: tuple[str, ...] = ("hashtag", "country"),
) -> DataFrame:
    """The same cells as ``sliding_cells``, summed per slide-long pane first.

    Observations are first counted per pane (one slide long) and key; each
    pane row is then copied to the ``window / slide`` windows that contain it
    and summed again (counts and sums decompose over panes). The first
    aggregate sees each observation once instead of once per window, which
    pays off when the window spans many slides. Needs window % slide == 0.
    """
    if window_seconds % slide_seconds:
        raise ValueError("window must be a whole number of slides")
    per_window = window_seconds // slide_seconds
    pane_end = (F.floor(F.unix_micros("ts") / F.lit(slide_seconds * 1_000_000)) + 1) * slide_seconds
    panes = observations.groupBy(pane_end.cast("long").alias("pane_end"), *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("sentiment").alias("_s")
    )
    copies = panes.select(
        F.explode(F.sequence(F.lit(0), F.lit(per_window - 1))).alias("_k"), "pane_end", *keys, "_n", "_s"
    ).withColumn("timestamp", F.col("pane_end") + F.col("_k") * slide_seconds)
    return (
        copies.groupBy("timestamp", *keys)
        .agg(F.sum("_n").cast("int").alias("frequency"), F.sum("_s").alias("sum_sentiment"))
        .withColumn("sentiment_score", F.col("sum_sentiment") / F.col("frequency"))
    )


def interval_counts(
    records: DataFrame, interval_seconds: int = COUNT_INTERVAL_SECONDS
) -> DataFrame:
    """Records per epoch-aligned interval of ``ts``; ``window_end`` in epoch seconds."""
    w = F.window("ts", f"{interval_seconds} seconds")
    return records.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("messages")).select(
        F.unix_seconds(F.col("w.end")).alias("window_end"), "messages"
    )
