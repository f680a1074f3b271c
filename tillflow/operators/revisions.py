"""How Gold daily sales changed with every landing batch.

A batch adds file versions and withdraws those that they replace. Both are differences:
what a version holds for a branch and day is added when it lands and taken off when the
next version of its file does. Adding up the differences in batch order gives the figures
after every batch without computing any batch's state from its rows, and only branch-days
that a batch touches appear at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import utc_day
from tillflow.functions.cleaning import MONEY_SUM_TYPE
from tillflow.operators.silver import clean_sales

BRANCH_DAY = ("sale_day", "branch_id")
FIGURES = ("total_sales_amount", "total_units_sold", "transaction_count")


def version_spans(raw: DataFrame) -> DataFrame:
    """Every file version with ``replaced_by``, the batch that lands the next one (null for the current version)."""
    by_file = Window.partitionBy("source_file").orderBy("batch_id")
    versions = raw.select("source_file", "batch_id").distinct()
    return versions.withColumn("replaced_by", F.lead("batch_id").over(by_file))


def batch_changes(raw: DataFrame) -> DataFrame:
    """What every batch adds to or takes off each branch-day that it touches.

    Columns: sale_day, branch_id, batch_id, rows, amount (exact), units, and transactions. A
    sale counts once for a branch-day however many file versions hold it, so its number of
    rows is followed from batch to batch: it adds one when that number leaves zero and takes
    one off when it comes back.
    """
    spans = version_spans(raw)
    sales = clean_sales(raw.drop("landed_at")).withColumn("sale_day", utc_day(F.col("sale_date")))
    held = sales.where("sale_day IS NOT NULL AND branch_id IS NOT NULL").groupBy(
        "source_file", "batch_id", *BRANCH_DAY, "sale_id"
    ).agg(
        F.count("*").alias("rows"),
        F.sum(F.col("sales_amount").cast(MONEY_SUM_TYPE)).alias("amount"),
        F.sum("quantity").alias("units"),
    )
    moment = lambda batch, sign: F.struct(F.col(batch).alias("at"), F.lit(sign).alias("sign"))
    moments = F.array_compact(F.array(moment("batch_id", 1), F.when(F.col("replaced_by").isNotNull(), moment("replaced_by", -1))))
    signed = held.join(spans, ["source_file", "batch_id"]).withColumn("moment", F.explode(moments)).select(
        *BRANCH_DAY, "sale_id", F.col("moment.at").alias("batch_id"),
        *[(F.col(c) * F.col("moment.sign")).alias(c) for c in ("rows", "amount", "units")],
    )
    sale = (*BRANCH_DAY, "sale_id")
    # One shuffle by sale serves both the sums of a batch and the running number of rows.
    net = signed.repartition(*sale).groupBy(*sale, "batch_id").agg(*[F.sum(c).alias(c) for c in ("rows", "amount", "units")])
    after = F.sum("rows").over(Window.partitionBy(*sale).orderBy("batch_id"))
    present = net.withColumn("after", after).withColumn(
        "transactions", (F.col("after") > 0).cast("int") - (F.col("after") - F.col("rows") > 0).cast("int")
    )
    return present.groupBy(*BRANCH_DAY, "batch_id").agg(
        *[F.sum(c).alias(c) for c in ("rows", "amount", "units", "transactions")]
    )


def daily_sales_revisions(raw: DataFrame) -> DataFrame:
    """One row per branch-day and batch after which its daily sales differ from before.

    Columns: sale_day, branch_id, batch_id, total_sales_amount, total_units_sold and
    transaction_count as they stand after the batch; all three are null where the batch left
    the branch-day without sales. ``raw`` holds every landed file version. For any batch, the
    last row of each branch-day up to it is daily sales as of that batch.
    """
    by_day = Window.partitionBy(*BRANCH_DAY).orderBy("batch_id")
    changes = ("rows", "amount", "units", "transactions")
    standing = batch_changes(raw).select(*BRANCH_DAY, "batch_id", *[F.sum(c).over(by_day).alias(c) for c in changes])
    figures = F.when(F.col("rows") > 0, F.struct("amount", "units", "transactions"))
    stated = standing.select(*BRANCH_DAY, "batch_id", figures.alias("now"))
    before = F.lag("now").over(by_day)
    revised = stated.withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before")))
    return revised.select(
        *BRANCH_DAY, "batch_id",
        F.col("now.amount").cast("double").alias("total_sales_amount"),
        F.col("now.units").cast("long").alias("total_units_sold"),
        F.col("now.transactions").cast("long").alias("transaction_count"),
    )


def daily_sales_revisions_sql(all_sales: str) -> str:
    """DuckDB statement that recomputes daily sales after every batch and compares neighbours.

    ``all_sales`` states every landed sales row, cleaned.
    """
    return f"""
WITH cleaned AS ({all_sales}),
batches AS (SELECT batch_id AS b, row_number() OVER (ORDER BY batch_id) AS n FROM (SELECT DISTINCT batch_id FROM raw_sales)),
versions AS (
  SELECT b, n, source_file, max(batch_id) AS batch_id
  FROM batches JOIN (SELECT DISTINCT source_file, batch_id FROM raw_sales) ON batch_id <= b GROUP BY 1, 2, 3),
states AS (
  SELECT b, n, CAST(sale_date AS DATE) AS sale_day, branch_id, SUM(CAST(sales_amount AS DECIMAL(18,4))) AS amount,
         SUM(quantity) AS units, count(DISTINCT sale_id) AS transactions
  FROM versions JOIN cleaned USING (source_file, batch_id)
  WHERE sale_date IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1, 2, 3, 4),
changes AS (
  SELECT COALESCE(x.n, y.n + 1) AS n, COALESCE(x.sale_day, y.sale_day) AS sale_day, COALESCE(x.branch_id, y.branch_id) AS branch_id,
         x.amount, x.units, x.transactions
  FROM states x FULL JOIN states y ON x.n = y.n + 1 AND x.sale_day = y.sale_day AND x.branch_id = y.branch_id
  WHERE (x.amount, x.units, x.transactions) IS DISTINCT FROM (y.amount, y.units, y.transactions))
SELECT sale_day, branch_id, b AS batch_id, CAST(amount AS DOUBLE) AS total_sales_amount,
       CAST(units AS BIGINT) AS total_units_sold, transactions AS transaction_count
FROM changes JOIN batches USING (n)
"""
