"""Where jobs keep checkpoints and intermediate tables.

Jobs that need durable scratch space (streaming checkpoints, tables written
to cut lineage) use the shared folder named by ``spark.checkpoint.dir``, so
that lost executors or a restarted driver find it again. Only when that
setting is absent (a local session, as in tests) is a fresh local folder
made and set on the session.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)

SETTING = "spark.checkpoint.dir"


_local_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; a local one if unset."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # sessions without a local SparkContext (Spark Connect)
    root = sc.getConf().get(SETTING, None) if sc is not None else None
    if not root:
        try:
            root = spark.conf.get(SETTING, None)
        except Exception:
            root = None
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        app = sc.applicationId if sc is not None else "session"
        if app not in _local_roots:
            _local_roots[app] = tempfile.mkdtemp(prefix="trendlab-checkpoints-")
            _log.warning("%s is not set; using local folder %s", SETTING, _local_roots[app])
            if sc is not None:
                sc.setCheckpointDir(_local_roots[app])
        root = _local_roots[app]
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut from its lineage; Spark removes the files when nothing refers to them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
