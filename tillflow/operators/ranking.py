"""Ranks and positions over large groups without a single-task window.

A window ordered over a whole table (or over one very large group) sorts all
of its rows in one task. The helpers here range-partition the rows on
(group, order) instead, so a large group spans many partitions; each
partition numbers its own rows, and a small per-partition count table turns
those local numbers into global ones. The range-partitioned rows are written
once to the checkpoint folder (``DataFrame.checkpoint``), which also cuts the
lineage before the two passes that read them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.settings import shared_root


def weight_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    weight: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_before``: total weight of rows of the same group sorted earlier.

    Rows are sorted by ``order`` within each ``keys`` group (ascending; give
    a unique order for positions, or one row per distinct value for rank
    counts). ``weight`` defaults to 1 per row, which makes ``_before`` the
    row's 0-based position in its group.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    w = F.col(weight) if weight else F.lit(1).cast("long")
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_root(spark)
    ranged = df.withColumn("_wt", w.cast("long")).repartitionByRange(n, *keys, *order_cols)
    # Materialise the partition numbers once: the range bounds come from a
    # sample, and two evaluations of the plan could number rows differently.
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    local_w = (
        Window.partitionBy("_pid", *keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.withColumn("_local", F.coalesce(F.sum("_wt").over(local_w), F.lit(0)))
    chunks = ranged.groupBy("_pid", *keys).agg(F.sum("_wt").alias("_chunk"))
    chunk_w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.withColumn("_off", F.coalesce(F.sum("_chunk").over(chunk_w), F.lit(0))).drop("_chunk")
    joined = local.join(offsets, ["_pid", *keys]) if keys else local.join(offsets, "_pid")
    return joined.withColumn("_before", F.col("_off") + F.col("_local")).drop(
        "_pid", "_wt", "_local", "_off"
    )


def count_smaller(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per distinct (keys, value): how many rows of the group have a smaller value.

    Works on the histogram of values, so ties share one count and each
    distinct value is ranked once.
    """
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = weight_before(hist, keys, [value], weight="_n")
    return ranked.select(*keys, value, F.col("_before").alias("smaller"))
