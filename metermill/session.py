"""Session settings the library relies on, and the shared working folder.

Library code never sets cluster settings; it reads them. The shared folder for
checkpoints and run outputs comes from ``spark.checkpoint.dir``, which on a
cluster names storage that every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class MissingSharedFolder(RuntimeError):
    """No shared checkpoint folder is configured for the session."""


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, from the SparkContext or the ``spark.checkpoint.dir`` setting."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return value
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder.

    On a cluster it must be configured. A single-machine ``local`` session with
    none configured gets a fresh temporary folder, which every task can reach
    because all tasks run on that machine.
    """
    value = checkpoint_dir(spark)
    if value:
        return value
    if spark.sparkContext.master.startswith("local"):
        value = tempfile.mkdtemp(prefix="metermill-checkpoints-")
        spark.sparkContext.setCheckpointDir(value)
        return checkpoint_dir(spark) or value
    raise MissingSharedFolder("set spark.checkpoint.dir to a folder on shared storage before running this job")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder."""
    base = require_checkpoint_dir(spark).rstrip("/")
    return f"{base}/metermill-runs/{name}-{uuid.uuid4().hex[:12]}"
