"""Session-level settings shared by every job.

Jobs never create their own SparkSession; they take the caller's session and
only pin what their results depend on (the UTC session zone).  Scratch and
state folders live under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Default stream/window parameters of the trend jobs (milliseconds).
WINDOW_SIZE_MS = 10 * 60 * 1000
WINDOW_SLIDE_MS = 60 * 1000
WATERMARK_DELAY_MS = 30 * 1000


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: event times without a zone are UTC and
    hour/day buckets are UTC buckets."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only a
    local-mode session without one gets a fresh folder of its own; on a
    cluster a missing setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that keep state need a shared folder"
            )
        root = tempfile.mkdtemp(prefix="logtide-ckpt-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    path = f"{checkpoint_root(spark)}/logtide/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def table_path(base: str, name: str) -> str:
    """Path of one table of a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"
