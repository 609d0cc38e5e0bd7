"""Ordered per-key metrics over trend cells: velocity, momentum and history.

Each hashtag and country is a time series of cells (one per window end where
it occurs). The metrics are analytic window functions over
``partitionBy(key).orderBy(timestamp)``. A key's partition holds at most one
row per window end, so its size is bounded by the time span / slide, never
by how many messages carry the tag: a hot tag does not make a hot task here.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from trendlab.functions import scoring as S

KEY = ("hashtag", "country")
HISTORY_LENGTH = 5


def _ordered(keys) -> Window:
    return Window.partitionBy(*keys).orderBy("timestamp")


def with_velocity_momentum(cells: DataFrame, keys=KEY) -> DataFrame:
    """Adds ``trend_velocity`` and ``trend_momentum`` to every cell.

    'Previous' is the previous existing cell of the key, whatever the gap.
    Velocity of a first cell is 1.0; momentum is velocity minus the previous
    velocity, 0.0 for a first cell. Both come from one sort of each key.
    """
    w = _ordered(keys)
    p1 = F.lag("frequency", 1).over(w)
    p2 = F.lag("frequency", 2).over(w)
    df = cells.withColumn("_p1", p1).withColumn("_p2", p2)
    v = S.velocity(F.col("frequency"), F.col("_p1"))
    prev_v = S.velocity(F.col("_p1"), F.col("_p2"))
    return (
        df.withColumn("trend_velocity", v)
        .withColumn(
            "trend_momentum",
            F.when(F.col("_p1").isNull(), F.lit(0.0)).otherwise(v - prev_v),
        )
        .drop("_p1", "_p2")
    )


def velocity_momentum(cells: DataFrame) -> DataFrame:
    return with_velocity_momentum(cells).select(
        "timestamp", "hashtag", "country", "frequency", "trend_velocity", "trend_momentum"
    )


def recent_history(vm: DataFrame, length: int = HISTORY_LENGTH, keys=KEY) -> DataFrame:
    """The key's last ``length`` measurements up to each cell, oldest first."""
    frame = _ordered(keys).rowsBetween(-(length - 1), Window.currentRow)
    item = F.struct(
        F.col("timestamp").alias("timestamp"),
        F.col("frequency").alias("frequency"),
        F.col("trend_velocity").alias("velocity"),
    )
    return vm.select(
        "timestamp", *keys, F.collect_list(item).over(frame).alias("history")
    )


def with_consistency(
    cells: DataFrame, slide_seconds: int = 15, slides: int = 5, keys=KEY
) -> DataFrame:
    """Adds ``consistency``: share of the last ``slides`` window ends with a cell."""
    frame = _ordered(keys).rangeBetween(-(slides - 1) * slide_seconds, Window.currentRow)
    return cells.withColumn(
        "consistency", F.count(F.lit(1)).over(frame).cast("double") / float(slides)
    )


def with_zscore(cells: DataFrame, previous: int = 5, keys=KEY) -> DataFrame:
    """Adds ``zscore`` of frequency against the up to ``previous`` preceding cells.

    Sample standard deviation; 0.0 with fewer than two preceding cells or
    when the deviation is 0.
    """
    frame = _ordered(keys).rowsBetween(-previous, -1)
    f = F.col("frequency").cast("double")
    df = (
        cells.withColumn("_n", F.count(f).over(frame))
        .withColumn("_mean", F.avg(f).over(frame))
        .withColumn("_std", F.stddev_samp(f).over(frame))
    )
    z = F.when(F.col("_n") < 2, F.lit(0.0)).otherwise(S.zscore(f, "_mean", "_std"))
    return df.withColumn("zscore", z).drop("_n", "_mean", "_std")


_EMA_SCHEMA = StructType(
    [
        StructField("timestamp", LongType()),
        StructField("hashtag", StringType()),
        StructField("country", StringType()),
        StructField("frequency", IntegerType()),
        StructField("ema", DoubleType()),
    ]
)


def ema_frequency(cells: DataFrame, alpha: float = 0.3, partitions: int | None = None) -> DataFrame:
    """Exponential moving average of frequency along each key's cells.

    ema of a first cell = its frequency; then alpha * f + (1 - alpha) * prev,
    over the key's whole history. The recurrence has no window-function
    form (a closed form with (1 - alpha)^-n overflows on long histories, a
    bounded frame would cut the history), so it runs as one ordered pass:
    cells are hash-partitioned by key and sorted by (key, timestamp) within
    each partition (Spark's external sort, spills as needed), then each
    Arrow batch is smoothed with a vectorised per-key ``ewm``. A key that
    continues from the previous batch is corrected exactly: its smoothed
    values differ from a fresh start by ``(1 - alpha)^i * d`` where ``d`` is
    the gap at its first row. Memory is one batch, whatever a key's length.
    """
    import numpy as np

    decay = 1.0 - alpha

    def smooth(batches):
        carry_key = None
        carry_ema = None
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.reset_index(drop=True)
            f = pdf["frequency"].astype("float64")
            keys = list(zip(pdf["hashtag"], pdf["country"]))
            key_s = pd.Series(pd.factorize(pd.Series(keys, dtype="object"))[0], index=pdf.index)
            smoothed = f.groupby(key_s, sort=False).ewm(alpha=alpha, adjust=False).mean()
            ema = smoothed.droplevel(0).sort_index().to_numpy(copy=True)
            if carry_key is not None and keys[0] == carry_key:
                first_code = key_s.iloc[0]
                idx = np.flatnonzero(key_s.to_numpy() == first_code)
                d0 = decay * (carry_ema - f.iloc[0])
                ema[idx] = ema[idx] + d0 * np.power(decay, np.arange(len(idx), dtype="float64"))
            carry_key = keys[-1]
            carry_ema = float(ema[-1])
            out = pdf[["timestamp", "hashtag", "country", "frequency"]].copy()
            out["ema"] = ema
            yield out

    ordered = cells.select("timestamp", "hashtag", "country", "frequency")
    ordered = (
        ordered.repartition(partitions, "hashtag", "country")
        if partitions
        else ordered.repartition("hashtag", "country")
    )
    ordered = ordered.sortWithinPartitions("hashtag", "country", "timestamp")
    return ordered.mapInPandas(smooth, schema=_EMA_SCHEMA)
