"""Explain how stock changed between two counts by what was sold in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import null_tokens_to_null, utc_day
from tillflow.operators import silver

ITEM = ("branch_id", "product_id")


def counted_units(raw_inventory: DataFrame) -> DataFrame:
    """Units of each product counted at a branch on a UTC day: branch_id, product_id, day, counted.

    Every stock item counts with its latest row of the day. Silver turns a missing quantity
    into 0, which would look like a loss, so such rows are left out before cleaning.
    """
    current = silver.latest_counts(raw_inventory).drop("landed_at")
    counts = silver.clean_inventory(current.where(null_tokens_to_null(F.col("on_hand_quantity")).isNotNull()))
    known = counts.where("branch_id is not null and product_id is not null and updated_at is not null")
    latest = F.max(F.struct("updated_at", "batch_id", "on_hand_quantity"))["on_hand_quantity"]
    items = known.groupBy(*ITEM, utc_day(F.col("updated_at")).alias("day"), "inventory_id").agg(latest.alias("units"))
    return items.groupBy(*ITEM, "day").agg(F.sum("units").alias("counted"))


def stock_changes(raw_inventory: DataFrame, silver_sales: DataFrame) -> DataFrame:
    """One row for every count that follows another of the same product and branch.

    Counts are taken before opening hours: sales from the previous count's day to the day
    before this count lie between them, so no sale lies in two rows. unexplained_units is
    positive for deliveries and negative for losses.

    Sales and counts shrink to one row a day first and then share a single pass in day
    order, which sums what was sold before each count. No sale is joined to a count.
    """
    sold = silver_sales.groupBy(*ITEM, utc_day(F.col("sale_date")).alias("day")).agg(F.sum("quantity").alias("sold"))
    counts = counted_units(raw_inventory)
    days = counts.withColumn("sold", F.lit(0).cast("long")).unionByName(
        sold.where("branch_id is not null and product_id is not null and day is not null").withColumn("counted", F.lit(None).cast("long"))
    )
    in_order = Window.partitionBy(*ITEM).orderBy("day")
    earlier = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # A day's own sales follow its count.
    today = F.sum("sold").over(Window.partitionBy(*ITEM, "day"))
    at_counts = days.withColumn("sold_before", F.sum("sold").over(earlier) - today).where("counted is not null")
    paired = at_counts.select(
        *ITEM, F.col("day").alias("count_day"), F.lag("day").over(in_order).alias("previous_day"),
        F.lag("counted").over(in_order).alias("opening_units"),
        (F.col("sold_before") - F.lag("sold_before").over(in_order)).alias("sold_units"), F.col("counted").alias("closing_units"),
    )
    unexplained = F.col("closing_units") - F.col("opening_units") + F.col("sold_units")
    return paired.where("previous_day is not null").withColumn("unexplained_units", unexplained)


STOCK_CHANGES_BODY_SQL = f""", known AS (
  SELECT * FROM ({silver.SILVER_INVENTORY_SQL} WHERE {silver.sql_null('landed.on_hand_quantity')} IS NOT NULL)
  WHERE branch_id IS NOT NULL AND product_id IS NOT NULL AND updated_at IS NOT NULL),
items AS (
  SELECT *, CAST(updated_at AS DATE) AS day FROM known
  QUALIFY row_number() OVER (PARTITION BY branch_id, product_id, CAST(updated_at AS DATE), inventory_id
    ORDER BY updated_at DESC, batch_id DESC, on_hand_quantity DESC) = 1),
counts AS (
  SELECT branch_id, product_id, day, CAST(sum(on_hand_quantity) AS BIGINT) AS units FROM items GROUP BY ALL),
pairs AS (
  SELECT branch_id, product_id, day AS count_day, lag(day) OVER w AS previous_day, lag(units) OVER w AS opening_units,
         units AS closing_units
  FROM counts WINDOW w AS (PARTITION BY branch_id, product_id ORDER BY day)),
explained AS (
  SELECT p.branch_id, p.product_id, count_day, previous_day, opening_units,
         CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS sold_units, closing_units
  FROM pairs p LEFT JOIN silver_sales s ON s.branch_id = p.branch_id AND s.product_id = p.product_id
    AND CAST(s.sale_date AS DATE) >= previous_day AND CAST(s.sale_date AS DATE) < count_day
  WHERE previous_day IS NOT NULL GROUP BY ALL)
SELECT *, closing_units - opening_units + sold_units AS unexplained_units FROM explained
"""
