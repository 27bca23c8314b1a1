"""Session settings and shared storage locations.

Jobs need wall-clock (zone-free) trip times, UTC event times for streams and
strict casts, so :func:`configure` pins those runtime settings on whatever
session the caller hands in. Written tables and stream checkpoints live under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``); the job reads
that setting and only falls back to a fresh folder when the session has none,
as in a test on one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh local folder;
    on a cluster the setting is required, because executors on other machines
    must see the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="fareflow-")
    spark.sparkContext.setCheckpointDir(local)
    return local


_MADE_HERE: set[str] = set()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    path = f"{shared_root(spark)}/fareflow/{name}/{uuid.uuid4().hex}"
    _MADE_HERE.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that :func:`fresh_dir` handed out in this process.

    Any other path is left alone: jobs never delete what they did not create.
    """
    if path not in _MADE_HERE:
        raise ValueError(f"{path} was not created by this run; not deleting it")
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
    _MADE_HERE.discard(path)


def table_path(base: str, name: str) -> str:
    """Path of a Parquet table called ``name`` inside folder ``base``."""
    return os.path.join(base, f"{name}.parquet")
