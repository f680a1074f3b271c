"""Reading the landed tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
the raw landed extracts (``raw_sales``, ``raw_products``, ``raw_customers``,
``raw_inventory``), the listing of landed files (``landed_files``), the object
store version listing (``bucket_objects``) and the warehouse sales table as an
earlier sync left it (``wh_sales``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table; later filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """The landed raw rows of one dataset, every file version."""
    return read_table(spark, folder, f"raw_{dataset}")
