"""Velocity and momentum kept as per-key state across micro-batches.

Analytic window functions (``lag``) are not allowed on a stream, so the
streaming trend job keeps, per (hashtag, country), the frequency and
velocity of its last emitted cell. Windows are emitted in watermark order,
so across micro-batches a key's cells arrive in time order; inside one
micro-batch they are sorted before use. Values therefore do not depend on
how cells are split into micro-batches or on a stop and resume.
"""

from __future__ import annotations

import sys
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

#: Groups that keys are dealt to. A group's cells of one micro-batch are in memory together;
#: a query keeps the number it was started with.
KEY_BUCKETS = 1024

KEY_SCHEMA = StructType([StructField("hashtag", StringType()), StructField("country", StringType())])
STATE_SCHEMA = StructType(
    [StructField("frequency", LongType()), StructField("velocity", DoubleType())]
)

CELL_WITH_METRICS = StructType(
    [
        StructField("timestamp", LongType()),
        StructField("hashtag", StringType()),
        StructField("country", StringType()),
        StructField("frequency", IntegerType()),
        StructField("sum_sentiment", DoubleType()),
        StructField("sentiment_score", DoubleType()),
        StructField("trend_velocity", DoubleType()),
        StructField("trend_momentum", DoubleType()),
    ]
)

# The processor is shipped with the query (pickled by value), so executors
# need no installed copy of this package to run it.
from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_ROW_COUNT = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def _velocity(f: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Growth against the frequency before, which is NaN for a key's first cell."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(before > 0, (f - before) / before, np.where(np.isnan(before) | (f > 0), 1.0, 0.0))


class VelocityProcessor(StatefulProcessor):
    """Per (hashtag, country): last (frequency, velocity); emits each cell with its metrics.

    Starting the processor for a group costs far more than a cell, and a key
    usually brings one to a few cells per micro-batch. So a group is a bucket
    of keys (see ``KEY_BUCKETS``), its cells are handled as columns, and the
    state is a map that is read and written once per key and micro-batch.

    ``ttl_ms`` expires keys idle for that long (processing time); off by
    default, as a returning tag would otherwise start anew.
    """

    def __init__(self, ttl_ms: int | None = None):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getMapState("last", KEY_SCHEMA, STATE_SCHEMA, self.ttl_ms or None)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        cells = pd.concat(rows, ignore_index=True)
        series = cells.groupby(["hashtag", "country"], dropna=False, sort=False).ngroup().to_numpy()
        order = np.lexsort((cells["timestamp"].to_numpy(), series))
        cells, series = cells.iloc[order], series[order]
        first = np.flatnonzero(np.diff(series, prepend=-1))
        last = np.append(first[1:], len(series)) - 1
        names = [tuple(None if pd.isna(x) else x for x in k) for k in zip(cells["hashtag"].iloc[first], cells["country"].iloc[first])]
        known = [self.last.getValue(k) for k in names] if self.last.exists() else [None] * len(names)

        f = cells["frequency"].to_numpy(dtype="float64")
        before = np.roll(f, 1)
        before[first] = [np.nan if k is None else k[0] for k in known]
        v = _velocity(f, before)
        v_before = np.roll(v, 1)
        v_before[first] = [np.nan if k is None else k[1] for k in known]
        m = np.where(np.isnan(v_before), 0.0, v - v_before)
        for k, i in zip(names, last):
            self.last.updateValue(k, (int(f[i]), float(v[i])))
        yield cells.assign(trend_velocity=v, trend_momentum=m)[CELL_WITH_METRICS.names]

    def close(self) -> None:
        pass
