"""Session settings the jobs rely on, and where jobs may write scratch tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects.  Time columns are UTC wall clocks, so the session
# zone must be UTC for timestamp/date conversions to mean the same everywhere.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Recommended for large inputs: adaptive execution re-plans joins from runtime
# sizes (broadcast only what turned out small, split skewed partitions).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the library needs and return the session."""
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF}.items():
        spark.conf.set(key, value)
    return spark


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that write intermediate or result tables put them here, because that
    folder is reachable from every executor and survives executor loss.  It is
    read from the session: ``SparkContext.getCheckpointDir()`` first, then the
    ``spark.checkpoint.dir`` setting.  Only a local-mode session without
    either gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        # A local-mode session runs on one machine, so its own temporary
        # folder is the folder every executor shares.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trafficlens-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the "
            "cluster (for example on HDFS or object storage)"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared work folder, unique to this run."""
    return f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
