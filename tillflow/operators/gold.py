"""Gold layer: daily branch sales and the enriched inventory snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import exact_sum, utc_day

DAILY_KEYS = ("sale_day", "branch_id")


def daily_totals(sales: DataFrame, day: Column) -> DataFrame:
    """Money, units and distinct transactions per (sale_day, branch_id).

    Rows whose day or branch is null are left out. A repeated sale_id adds to
    both sums but counts once. The money sum is exact to four decimals, so
    the result does not depend on partitioning. Spark plans this as a partial
    aggregation on (day, branch, sale_id) before the shuffle, so a hot branch
    is pre-reduced on the map side.
    """
    keyed = sales.select(
        day.alias("sale_day"), "branch_id", "sale_id", "quantity", "sales_amount"
    ).where(F.col("sale_day").isNotNull() & F.col("branch_id").isNotNull())
    return keyed.groupBy(*DAILY_KEYS).agg(
        exact_sum(F.col("sales_amount")).alias("total_sales_amount"),
        F.sum("quantity").cast("long").alias("total_units_sold"),
        F.count_distinct("sale_id").alias("transaction_count"),
    )


def daily_sales(silver_sales: DataFrame) -> DataFrame:
    """What each branch sold each UTC day (Gold ``daily_sales``)."""
    return daily_totals(silver_sales, utc_day(F.col("sale_date")))


def inventory_health(on_hand: Column, level: Column) -> Column:
    """'reorder_required' when stock is at or below its reorder level."""
    return F.when(on_hand <= level, F.lit("reorder_required")).otherwise(F.lit("healthy"))


def inventory_snapshot(silver_inventory: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Every inventory row with product name, category and reorder health.

    Products are matched on product_id alone, null matching null; a product
    listed k times gives its inventory rows k times, and unmatched rows stay
    once with null name and category. The join strategy is left to adaptive
    execution: the catalogue side is broadcast when its measured size is under
    the broadcast threshold, otherwise both sides are shuffled on product_id
    with skewed partitions split.
    """
    products = silver_products.select(
        F.col("product_id").alias("p_product_id"), "product_name", "category"
    )
    joined = silver_inventory.join(
        products, silver_inventory["product_id"].eqNullSafe(products["p_product_id"]), "left"
    )
    return joined.select(
        "inventory_id",
        "branch_id",
        "product_id",
        "on_hand_quantity",
        "reorder_level",
        "stock_status",
        "updated_at",
        "source_file",
        "batch_id",
        "product_name",
        "category",
        inventory_health(F.col("on_hand_quantity"), F.col("reorder_level")).alias("inventory_health"),
    )


DAILY_SALES_BODY_SQL = """
SELECT CAST(sale_date AS DATE) AS sale_day, branch_id,
       CAST(SUM(CAST(sales_amount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales_amount,
       CAST(SUM(quantity) AS BIGINT) AS total_units_sold,
       COUNT(DISTINCT sale_id) AS transaction_count
FROM silver_sales
WHERE sale_date IS NOT NULL AND branch_id IS NOT NULL
GROUP BY 1, 2
"""

INVENTORY_SNAPSHOT_BODY_SQL = """
SELECT i.inventory_id, i.branch_id, i.product_id, i.on_hand_quantity, i.reorder_level,
       i.stock_status, i.updated_at, i.source_file, i.batch_id, p.product_name, p.category,
       CASE WHEN i.on_hand_quantity <= i.reorder_level THEN 'reorder_required' ELSE 'healthy' END
         AS inventory_health
FROM silver_inventory i
LEFT JOIN silver_products p ON i.product_id IS NOT DISTINCT FROM p.product_id
"""
