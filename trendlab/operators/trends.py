"""Trend rows: cells with velocity, momentum, label and score, and their upkeep.

The trend row has the fixed nine-column result schema. This module also
holds the operations on sets of trend rows that the job needs: the
worldwide roll-up over countries, keeping one row per cell when several
results arrive, and merging a newer result set into an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlab.functions import scoring as S
from trendlab.operators.momentum import with_velocity_momentum
from trendlab.schema import CELL_KEY, TREND_COLUMNS, TREND_RESULT


def to_result_schema(df: DataFrame) -> DataFrame:
    """Select and cast the nine result columns in their fixed order, all nullable.

    ``when(c IS NOT NULL, c)`` keeps every value and declares the column
    nullable, as the result schema does.
    """
    cols = []
    for f in TREND_RESULT.fields:
        c = F.col(f.name).cast(f.dataType)
        cols.append(F.when(c.isNotNull(), c).alias(f.name))
    return df.select(*cols)


def trend_rows(cells: DataFrame, clamp_frequency: bool = False, keys: tuple[str, ...] = ("hashtag", "country")) -> DataFrame:
    """One trend row per cell, in the fixed result schema; velocity and momentum run over the cells of equal ``keys``."""
    vm = with_velocity_momentum(cells, keys=keys)
    return to_result_schema(
        vm.withColumn("sentiment_type", S.sentiment_label("sentiment_score")).withColumn(
            "trend_score",
            S.trend_score("frequency", "sentiment_score", "trend_momentum", clamp_frequency),
        )
    )


def trend_scores(cells: DataFrame, clamp_frequency: bool = False) -> DataFrame:
    vm = with_velocity_momentum(cells)
    return vm.select(
        "timestamp",
        "hashtag",
        "country",
        "frequency",
        "sentiment_score",
        "trend_momentum",
        S.trend_score("frequency", "sentiment_score", "trend_momentum", clamp_frequency).alias(
            "trend_score"
        ),
    )


def worldwide_rollup(cells: DataFrame, clamp_frequency: bool = False) -> DataFrame:
    """Trend rows per window end and hashtag over all countries together."""
    world = cells.groupBy("timestamp", "hashtag").agg(
        F.sum("frequency").cast("int").alias("frequency"),
        F.sum("sum_sentiment").alias("_sum"),
    ).withColumn("sentiment_score", F.col("_sum") / F.col("frequency"))
    vm = with_velocity_momentum(world, keys=("hashtag",))
    return vm.select(
        "timestamp",
        "hashtag",
        "frequency",
        "sentiment_score",
        S.sentiment_label("sentiment_score").alias("sentiment_type"),
        "trend_velocity",
        "trend_momentum",
        S.trend_score("frequency", "sentiment_score", "trend_momentum", clamp_frequency).alias(
            "trend_score"
        ),
    )


def dedup_trend_rows(rows: DataFrame) -> DataFrame:
    """One row per (timestamp, hashtag, country): the best-scoring one.

    Ties go to the higher frequency, then sentiment, then velocity. Done as
    a hash aggregate of ``max(struct(order..., row))`` with a map-side partial
    step, not a sort of all rows.
    """
    others = [c for c in TREND_COLUMNS if c not in CELL_KEY]
    best = F.max(
        F.struct(
            F.col("trend_score").alias("_o1"),
            F.col("frequency").alias("_o2"),
            F.col("sentiment_score").alias("_o3"),
            F.col("trend_velocity").alias("_o4"),
            *[F.col(c).alias(c) for c in others],
        )
    ).alias("_best")
    return to_result_schema(
        rows.groupBy(*CELL_KEY).agg(best).select(*CELL_KEY, *[F.col(f"_best.{c}").alias(c) for c in others])
    )


def merge_trend_rows(existing: DataFrame, update: DataFrame) -> DataFrame:
    """Rows of ``update`` plus the rows of ``existing`` whose cell is not in it.

    Merging the same update again changes nothing (idempotent). Cell keys
    compare null-safe.
    """
    upd_keys = update.select(*[F.col(c).alias(f"_u_{c}") for c in CELL_KEY])
    cond = [existing[c].eqNullSafe(upd_keys[f"_u_{c}"]) for c in CELL_KEY]
    keep = existing.join(upd_keys, on=cond, how="left_anti")
    return to_result_schema(update).unionByName(to_result_schema(keep))
