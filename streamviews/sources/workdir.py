"""Where durable outputs, state tables and checkpoints of jobs live.

The folder is the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``, or the folder given to ``setCheckpointDir``).  Only
a local-mode session without either gets a private temporary folder, set
once as its checkpoint folder.
"""

from __future__ import annotations

import os
import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def _as_path(location: str) -> str:
    # Local folders come back from the context as file: URIs.
    if location.startswith("file:"):
        return posixpath.normpath("/" + location[len("file:"):].lstrip("/"))
    return location


def work_dir(spark: SparkSession) -> str:
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for durable job outputs"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="streamviews-"))
        path = spark.sparkContext.getCheckpointDir()
    return _as_path(path)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared work folder."""
    base = work_dir(spark)
    if "://" not in base:
        base = os.path.abspath(base)
    return posixpath.join(base, "streamviews", f"{job}-{uuid.uuid4().hex[:12]}")
