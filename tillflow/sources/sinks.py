"""Writing tables to storage and reading what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as stored.

    Reading the written files back cuts the lineage: later stages start from
    storage, so a lost executor re-reads files instead of recomputing the
    whole upstream plan.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
