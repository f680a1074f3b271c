"""Session settings and shared storage locations.

Every job runs with UTC as the session time zone: zone-less timestamps in the
extracts mean UTC, and calendar days are UTC days. Jobs that write tables put
them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never under a machine-local folder, so a lost executor can always re-read what
an earlier stage published.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


# Landed rows take some 16 bytes each in a table file and twenty times that in memory. Tasks of
# bounded size need the same memory however large the tables are.
# By setting: Spark's default and the size that the jobs take instead.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": ("134217728b", "32m"),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": ("67108864b", "16m"),
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on: UTC days, failing casts, adaptive plans.

    Task sizes are only set where the session does not have its own.
    """
    for name, (default, size) in TASK_SIZES.items():
        if spark.conf.get(name) == default:
            spark.conf.set(name, size)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh folder is made and recorded in the session so later calls reuse it.
    On a cluster an absent setting is an error: a local folder would vanish
    with the executor that wrote it.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            # Set after the context started: DataFrame.checkpoint needs it too.
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="tillflow-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/tillflow/{job}/{uuid.uuid4().hex}"
