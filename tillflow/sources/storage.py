"""Small storage queries through the Hadoop file system of the session.

Used to find committed outputs: Spark's job commit writes ``_SUCCESS`` only
after every task of a write has committed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_committed(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(p))


def child_folders(spark: SparkSession, root: str) -> list[str]:
    """Sub-folders of ``root`` (empty when ``root`` does not exist), sorted by name."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())


def committed_children(spark: SparkSession, root: str) -> list[str]:
    """Sub-folders of ``root`` holding a committed write, sorted by name."""
    return [k for k in child_folders(spark, root) if is_committed(spark, k)]


def newest_committed(spark: SparkSession, root: str) -> str | None:
    """The last by name of the committed sub-folders, looked for from the end."""
    return next((k for k in reversed(child_folders(spark, root)) if is_committed(spark, k)), None)
