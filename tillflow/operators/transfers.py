"""Cover reorder needs from branches that have stock to spare.

Per product, needed units and spare units are laid out on two lines, largest branch
first; the n-th needed unit comes from the n-th spare unit. Cutting both lines wherever
a branch ends on either one gives stretches with one sender and one receiver, so the
plan takes sorted passes over the branches of a product and no join of all with all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def branch_transfer_plan(inventory_latest: DataFrame) -> DataFrame:
    """Units of each product that one branch sends another: product_id, from_branch, to_branch, units.

    A branch at or below its reorder level needs enough units to get one above it; a
    branch further above it can spare the rest. Rows without branch or product are left out.
    """
    surplus = F.col("on_hand_quantity").cast("long") - F.col("reorder_level") - 1
    stock = (
        inventory_latest.where(F.col("branch_id").isNotNull() & F.col("product_id").isNotNull())
        .select("product_id", "branch_id", (surplus < 0).alias("needs"), F.abs(surplus).alias("units"))
        .where("units > 0")
    )
    line = Window.partitionBy("product_id", "needs").orderBy(F.desc("units"), "branch_id")
    ends = stock.withColumn("end", F.sum("units").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    cuts = Window.partitionBy("product_id").orderBy("end", "needs")
    onward = cuts.rowsBetween(0, Window.unboundedFollowing)
    return (
        ends.select(
            "product_id",
            F.first(F.when(~F.col("needs"), F.col("branch_id")), ignorenulls=True).over(onward).alias("from_branch"),
            F.first(F.when(F.col("needs"), F.col("branch_id")), ignorenulls=True).over(onward).alias("to_branch"),
            (F.col("end") - F.lag("end", 1, 0).over(cuts)).alias("units"),
        )
        .where("units > 0 and from_branch is not null and to_branch is not null")
    )


# The plan as a DuckDB statement over the Silver tables and ``latest``, the current stock.
BRANCH_TRANSFER_PLAN_SELECT_SQL = """
, stock AS (
  SELECT product_id, branch_id, on_hand_quantity - reorder_level - 1 AS surplus FROM latest
  WHERE product_id IS NOT NULL AND branch_id IS NOT NULL),
line AS (
  SELECT *, abs(surplus) AS units, sum(abs(surplus)) OVER (
    PARTITION BY product_id, surplus < 0 ORDER BY abs(surplus) DESC, branch_id) AS stop
  FROM stock WHERE surplus <> 0)
SELECT s.product_id, s.branch_id AS from_branch, n.branch_id AS to_branch,
       CAST(least(s.stop, n.stop) - greatest(s.stop - s.units, n.stop - n.units) AS BIGINT) AS units
FROM line s JOIN line n ON s.product_id = n.product_id AND s.surplus > 0 AND n.surplus < 0
  AND s.stop > n.stop - n.units AND n.stop > s.stop - s.units
"""


def branch_transfer_plan_sql(silver_ctes: str, inventory_latest_body: str) -> str:
    """The whole statement, with the current stock taken from ``inventory_latest_body``."""
    return f"{silver_ctes}, latest AS ({inventory_latest_body}) {BRANCH_TRANSFER_PLAN_SELECT_SQL}"
