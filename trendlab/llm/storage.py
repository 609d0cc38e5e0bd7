"""Intermediate results kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trendlab.plans.workspace import checkpoint_root, new_run_dir

def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut from its lineage; Spark removes the files when nothing refers to them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def checkpointed_with_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """:func:`checkpointed`, and how many rows meet ``condition``; they are counted while they are written, not by a further query."""
    seen = Observation()
    return checkpointed(df.observe(seen, F.count_if(condition).alias("n"))), seen.get["n"]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table of its own and read back; for large results of which later steps read few columns."""
    folder = new_run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
