"""Session helpers: where jobs keep their output, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest size, as JSON text, that a side may have and still be broadcast.  Control tables (sources, objects,
# due windows) stay far below this; what grows with source data falls back to a shuffle join.
BROADCAST_BYTES = 64 * 1024 * 1024


def work_root(spark: SparkSession) -> str:
    """Shared folder for job output and lineage cuts.

    Uses the checkpoint directory the cluster names in ``spark.checkpoint.dir``
    (every executor can reach it).  Only in local mode may it be unset; then a
    fresh local folder is created and registered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
        root = tempfile.mkdtemp(prefix="tidemark-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder under the shared work root."""
    return f"{work_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


_SMALL: dict[tuple, bool] = {}


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its measured size is within ``limit`` bytes.

    The size is one cheap action over a control-sized frame, remembered for the
    same plan over the same files within a session.  Beyond the limit the frame
    is returned unchanged and Spark plans a shuffle join instead.
    """
    key = (id(df.sparkSession), df.semanticHash(), tuple(df.inputFiles()), limit)
    if key not in _SMALL:
        size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        _SMALL[key] = (size or 0) <= limit
    return F.broadcast(df) if _SMALL[key] else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (reliable checkpoint)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
