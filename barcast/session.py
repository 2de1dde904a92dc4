"""Session-level settings the engine reads: the shared work folder and partition counts."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lakes created by convenience entry points, streaming checkpoints and lineage
    cuts live under it. On a cluster the setting must name shared storage; only a
    local session without the setting gets a fresh temporary folder.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not path:
            if not re.match(r"local(\[|$)", context.master):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            path = tempfile.mkdtemp(prefix="barcast-")
        context.setCheckpointDir(path)
    return (path or context.getCheckpointDir()).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder under the work folder."""
    return f"{work_dir(spark)}/barcast/{name}-{uuid.uuid4().hex[:12]}"


def group_partitions(spark: SparkSession) -> int:
    """Partitions for per-ticker Python groups (model fits, sweeps).

    Their cost follows each ticker's rows, not bytes, so they get an explicit,
    generous count: adaptive execution leaves it alone and hash placement of
    uneven groups evens out across many small tasks.
    """
    return max(spark.sparkContext.defaultParallelism * 8, 1)
