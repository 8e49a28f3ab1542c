"""Session settings the library relies on, and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every computation in the library is done on epoch numbers and is zone-free;
    the zone only matters when TIMESTAMP results are displayed or collected, and
    the library documents its timestamps as UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and derived tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir).
    Raises when neither is set: jobs that cut lineage or keep stream state must
    write to storage every executor can reach, never a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(e.g. an HDFS or object-store folder) before running this job"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under :func:`checkpoint_root`."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for ``purpose``."""
    return f"{checkpoint_root(spark)}/clicktide/{purpose}-{uuid.uuid4().hex[:12]}"
