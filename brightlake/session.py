"""Where jobs keep the tables and checkpoints they write.

A cluster names its shared folder in ``spark.checkpoint.dir``; every table,
stream checkpoint and lineage cut of this library lives below it.  Only a
``local`` session without that setting gets a fresh private folder, so tests
and laptop runs work out of the box while cluster runs never touch a
machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, created for local sessions only."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="brightlake-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/brightlake/{job}-{uuid.uuid4().hex[:12]}"
