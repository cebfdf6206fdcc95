"""Session helpers: a UTC session for local runs and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerlake") -> SparkSession:
    """A local session with the settings the jobs assume (UTC clock, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). A local session that
    names none gets a fresh folder. On a cluster, where a local folder would scatter the files
    over the machines, a missing setting is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        path = tempfile.mkdtemp(prefix="ledgerlake-")
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared dir for one run's outputs."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:") or "://" not in path:
        local = path[len("file:"):] if path.startswith("file:") else path
        os.makedirs(local.replace("//", "/", 1) if local.startswith("//") else local, exist_ok=True)
    return path
