"""Session helpers shared by the jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "kiln") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    All times in the platform tables are UTC, so the session zone is pinned to
    UTC. Adaptive execution is on so that shuffle partitions are coalesced at
    small scale and skewed join partitions are split at large scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every job reads and writes UTC times."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, a folder every executor can
    reach. Only when the session names none (local runs, tests) is a fresh
    folder under the system temp directory set as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        import tempfile
        root = tempfile.mkdtemp(prefix="kiln-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


_RUN_DIRS: dict[str, str] = {}


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared checkpoint root.

    All such folders of an application lie in one that is deleted when the
    application ends; results to keep belong in a folder that the caller names.
    """
    app = spark.sparkContext.applicationId
    if app not in _RUN_DIRS:
        path = os.path.join(shared_checkpoint_root(spark), f"run-{uuid.uuid4().hex[:12]}")
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        files.mkdirs(folder)
        files.deleteOnExit(folder)
        _RUN_DIRS[app] = path
    return os.path.join(_RUN_DIRS[app], f"{label}-{uuid.uuid4().hex[:12]}")
