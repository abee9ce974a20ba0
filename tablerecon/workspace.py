"""Shared working folders.

Jobs that must keep state across stops (exports of a run, streaming
checkpoints, saved batch reports, incremental reports) keep it under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach. The library never falls back to a machine-local folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if none is set."""
    root = None
    try:
        root = spark.conf.get(CHECKPOINT_CONF, None)
    except Exception:
        root = None
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder shared by the cluster "
            "(the library keeps exports and state there)"
        )
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """``<checkpoint root>/tablerecon/<parts...>``."""
    return os.path.join(checkpoint_root(spark), "tablerecon", *parts)


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the work root for one run."""
    return work_path(spark, purpose, uuid.uuid4().hex)


def complete_attempt(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> str | None:
    """The first folder below ``folder`` that holds ``marker``, which Spark
    writes once all files are committed; None if no attempt was completed.
    Attempts write to folders of their own, so none has to be removed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted(status.getPath().getName() for status in fs.listStatus(path))
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return next((os.path.join(folder, name) for name in names if fs.exists(made(os.path.join(folder, name, marker)))), None)


def new_attempt(folder: str) -> str:
    """A new, unused folder below ``folder``."""
    return os.path.join(folder, uuid.uuid4().hex)
