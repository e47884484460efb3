"""Where jobs keep the tables and reports they write.

Jobs that write (tables, reports, stream checkpoints) work under the shared folder
the cluster names in ``spark.checkpoint.dir``; each run takes a fresh subfolder,
so reruns never collide and nothing written earlier is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoWorkFolderError(RuntimeError):
    """The session names no shared folder for written tables."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise NoWorkFolderError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_root(spark)}/tallyloom/{job}-{uuid.uuid4().hex[:12]}"
