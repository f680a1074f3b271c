"""Data audits: duplicates, re-sent files, lateness, orphans and price checks.

Row-level inputs are always reduced by an aggregation (with its map-side
partial step) before they meet a join, so joins run on per-key summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import exact_sum, null_tokens_to_null, to_instant, utc_day
from tillflow.functions.cleaning import MONEY_SUM_TYPE
from tillflow.schemas import DATA_COLUMNS


def exact_duplicate_rows(raw_sales: DataFrame) -> DataFrame:
    """Raw rows occurring more than once, all columns equal, null equal to null."""
    cols = raw_sales.columns
    return (
        raw_sales.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def duplicate_sale_ids(silver_sales: DataFrame) -> DataFrame:
    """Sale ids with at least two different cleaned rows (lineage ignored)."""
    compared = [c for c in silver_sales.columns if c not in ("source_file", "batch_id")]
    distinct_rows = silver_sales.groupBy(*compared).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("sales_amount").cast(MONEY_SUM_TYPE)).alias("_amount"),
    )
    per_id = distinct_rows.groupBy("sale_id").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("product_id").alias("product_count"),
        F.count_distinct(utc_day(F.col("sale_date"))).alias("day_count"),
        F.sum("_amount").cast("double").alias("amount_total"),
    )
    return per_id.where(F.col("distinct_rows") >= 2)


def file_version_changes(raw_sales: DataFrame) -> DataFrame:
    """What each re-sent sales file changed against its previous version.

    Rows are compared as multisets over the nine data columns. Only files
    landed more than once are looked at; both versions are reduced to row
    counts and combined with a union and an aggregation (null equal to null)
    instead of a full outer join. The lists of files go to every task, so that no row of
    a file landed once is shuffled.
    """
    data = list(DATA_COLUMNS["sales"])
    versions = raw_sales.select("source_file", "batch_id").distinct()
    w = Window.partitionBy("source_file").orderBy("batch_id")
    chain = versions.withColumn("previous_batch_id", F.lag("batch_id").over(w)).where(
        F.col("previous_batch_id").isNotNull()
    )
    resent = chain.select("source_file").distinct()
    counts = (
        raw_sales.join(F.broadcast(resent), "source_file", "left_semi")
        .groupBy("source_file", "batch_id", *data)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    new_side = counts.join(F.broadcast(chain.select("source_file", "batch_id")), ["source_file", "batch_id"], "left_semi").select(
        "source_file", "batch_id", *data, F.col("_n").alias("_new"), F.lit(0).cast("long").alias("_old")
    )
    old_side = counts.join(
        F.broadcast(chain.select("source_file", F.col("previous_batch_id").alias("batch_id"), F.col("batch_id").alias("_next"))),
        ["source_file", "batch_id"],
    ).select(
        "source_file", F.col("_next").alias("batch_id"), *data, F.lit(0).cast("long").alias("_new"),
        F.col("_n").alias("_old"),
    )
    both = new_side.unionByName(old_side).groupBy("source_file", "batch_id", *data).agg(
        F.sum("_new").alias("_new"), F.sum("_old").alias("_old")
    )
    kept = F.least("_new", "_old")
    per_row = both.select(
        "source_file", "batch_id", "sale_id", "_new", "_old", kept.alias("_kept")
    )
    per_sale = (
        per_row.where(F.col("sale_id").isNotNull())
        .groupBy("source_file", "batch_id", "sale_id")
        .agg(
            (F.sum("_new") > 0).alias("_in_new"),
            (F.sum("_old") > 0).alias("_in_old"),
            F.max(F.col("_new") != F.col("_old")).alias("_differs"),
        )
        .where(F.col("_in_new") & F.col("_in_old") & F.col("_differs"))
        .groupBy("source_file", "batch_id")
        .agg(F.count(F.lit(1)).alias("changed_sale_ids"))
    )
    totals = per_row.groupBy("source_file", "batch_id").agg(
        F.sum("_kept").alias("kept_rows"),
        F.sum(F.col("_new") - F.col("_kept")).alias("added_rows"),
        F.sum(F.col("_old") - F.col("_kept")).alias("removed_rows"),
    )
    out = chain.join(totals, ["source_file", "batch_id"], "left").join(
        per_sale, ["source_file", "batch_id"], "left"
    )
    return out.select(
        "source_file",
        "batch_id",
        "previous_batch_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("kept_rows", "added_rows", "removed_rows", "changed_sale_ids")],
    )


def late_arrival_profile(raw_sales: DataFrame) -> DataFrame:
    """How many days after the sale each landing batch's rows arrived."""
    sale_at = to_instant(null_tokens_to_null(F.col("sale_date")))
    late = F.datediff(F.to_date("landed_at"), F.to_date(sale_at))
    rows = raw_sales.select("batch_id", late.alias("_late"))
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_late").isNull()).alias("null_date_rows"),
        F.count_if(F.col("_late") <= 1).alias("on_time_rows"),
        F.count_if((F.col("_late") >= 2) & (F.col("_late") <= 7)).alias("late_rows"),
        F.count_if(F.col("_late") > 7).alias("very_late_rows"),
        F.max("_late").cast("int").alias("max_lateness_days"),
    )


def orphan_sale_keys(silver_sales: DataFrame, silver_products: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Sales product and customer ids that match no catalogue or customer record."""
    out = None
    for kind, col, ref in (
        ("product", "product_id", silver_products),
        ("customer", "customer_id", silver_customers),
    ):
        per_key = silver_sales.groupBy(col).agg(
            F.count(F.lit(1)).alias("row_count"),
            exact_sum(F.col("sales_amount")).alias("amount_total"),
        )
        known = ref.select(col).where(F.col(col).isNotNull()).distinct()
        orphans = per_key.join(known, col, "left_anti").select(
            F.lit(kind).alias("key_kind"), F.col(col).alias("key_value"), "row_count", "amount_total"
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out


def orphan_inventory_products(silver_inventory: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Inventory whose product_id is null or missing from the catalogue."""
    per_key = silver_inventory.groupBy("branch_id", "product_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.max("updated_at").alias("last_updated_at")
    )
    known = silver_products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return per_key.join(known, "product_id", "left_anti").select(
        "branch_id", "product_id", "row_count", "last_updated_at"
    )


def price_consistency(silver_sales: DataFrame) -> DataFrame:
    """Lines whose amount is more than a cent off quantity times unit price.

    The expected amount is computed in decimal and rounded half away from
    zero, so the one-cent test is exact.
    """
    rows = silver_sales.where(F.col("unit_price").isNotNull())
    expected = F.round(
        F.col("quantity").cast("decimal(12,0)") * F.col("unit_price").cast("decimal(24,8)"), 2
    )
    gap = F.col("sales_amount").cast(MONEY_SUM_TYPE) - expected
    bad = F.abs(gap) > F.lit(0.01).cast("decimal(4,2)")
    g = rows.groupBy("branch_id", utc_day(F.col("sale_date")).alias("sale_day")).agg(
        F.count_if(bad).alias("inconsistent_rows"),
        F.count(F.lit(1)).alias("checked_rows"),
        F.sum(F.when(bad, gap)).cast("double").alias("amount_gap"),
    )
    return g.where(F.col("inconsistent_rows") > 0)


def catalog_price_drift(silver_sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Till prices against the catalogue price in force at the time of sale.

    An as-of join: catalogue listings of a (product, branch) become validity
    intervals [last_updated, next last_updated), and each sale is matched to
    the interval holding its sale_date. Only the interval table is windowed
    (a few versions per product and branch); sales are joined on the
    (product, branch) equality plus the interval test.
    """
    listings = (
        silver_products.where(
            F.col("product_id").isNotNull() & F.col("branch_id").isNotNull() & F.col("last_updated").isNotNull()
        )
        .groupBy("product_id", "branch_id", "last_updated")
        .agg(F.max("unit_price").alias("catalog_price"))
    )
    w = Window.partitionBy("product_id", "branch_id").orderBy("last_updated")
    intervals = listings.withColumn("_until", F.lead("last_updated").over(w))
    sales = silver_sales.where(F.col("sale_date").isNotNull() & F.col("unit_price").isNotNull()).select(
        "branch_id", "product_id", "sale_date", F.col("unit_price").alias("sale_price")
    )
    cond = (
        (sales["product_id"] == intervals["product_id"])
        & (sales["branch_id"] == intervals["branch_id"])
        & (sales["sale_date"] >= intervals["last_updated"])
        & (intervals["_until"].isNull() | (sales["sale_date"] < intervals["_until"]))
    )
    j = sales.join(intervals, cond).select(
        sales["branch_id"], sales["product_id"], "sale_price", "catalog_price"
    ).where(F.col("catalog_price").isNotNull())
    return j.groupBy("branch_id", "product_id").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.count_if(F.abs(F.col("sale_price") - F.col("catalog_price")) > 0.005).alias("off_price_rows"),
        F.avg(F.when(F.col("catalog_price") != 0, F.col("sale_price") / F.col("catalog_price"))).alias("mean_ratio"),
    )


def customer_email_clash(silver_customers: DataFrame) -> DataFrame:
    """Emails held by two or more customer ids, with the sorted id list."""
    pairs = (
        silver_customers.where(F.col("email").isNotNull() & F.col("customer_id").isNotNull())
        .select("email", "customer_id")
        .distinct()
    )
    g = pairs.groupBy("email").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
    )
    return g.where(F.col("customer_count") >= 2)


def stock_label_mismatch(inventory_snapshot: DataFrame) -> DataFrame:
    """Rows whose source stock label disagrees with the computed health."""
    low = F.col("stock_status").isin("low_stock", "out_of_stock")
    disagree = ((F.col("inventory_health") == "reorder_required") & ~low) | (
        (F.col("inventory_health") == "healthy") & low
    )
    rows = inventory_snapshot.where(F.col("stock_status").isNotNull() & disagree)
    return rows.groupBy("branch_id", "stock_status", "inventory_health").agg(
        F.count(F.lit(1)).alias("row_count")
    )


# DuckDB statements stating some audits, used as independent checks.
EXACT_DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS copies FROM raw_sales GROUP BY ALL HAVING count(*) > 1
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH r AS (
  SELECT batch_id,
         date_diff('day', CAST({instant} AS DATE), CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) AS late
  FROM raw_sales)
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE late IS NULL) AS null_date_rows,
       count(*) FILTER (WHERE late <= 1) AS on_time_rows,
       count(*) FILTER (WHERE late BETWEEN 2 AND 7) AS late_rows,
       count(*) FILTER (WHERE late > 7) AS very_late_rows,
       CAST(max(late) AS INTEGER) AS max_lateness_days
FROM r GROUP BY batch_id
"""


def late_arrival_sql() -> str:
    from tillflow.operators.silver import sql_instant, sql_null

    return LATE_ARRIVAL_PROFILE_SQL.replace("{instant}", sql_instant(sql_null("sale_date")))

ORPHAN_INVENTORY_PRODUCTS_BODY_SQL = """
SELECT branch_id, product_id, count(*) AS row_count, max(updated_at) AS last_updated_at
FROM silver_inventory
WHERE product_id IS NULL
   OR product_id NOT IN (SELECT product_id FROM silver_products WHERE product_id IS NOT NULL)
GROUP BY branch_id, product_id
"""


DUPLICATE_SALE_IDS_BODY_SQL = """
SELECT sale_id, count(*) AS row_count,
       count(DISTINCT (sale_date, branch_id, product_id, customer_id, quantity, unit_price, sales_amount,
                       payment_method)) AS distinct_rows,
       count(DISTINCT product_id) AS product_count, count(DISTINCT CAST(sale_date AS DATE)) AS day_count,
       CAST(SUM(CAST(sales_amount AS DECIMAL(18,4))) AS DOUBLE) AS amount_total
FROM silver_sales GROUP BY sale_id
HAVING count(DISTINCT (sale_date, branch_id, product_id, customer_id, quantity, unit_price, sales_amount,
                       payment_method)) >= 2
"""

ORPHAN_SALE_KEYS_BODY_SQL = """
SELECT 'product' AS key_kind, product_id AS key_value, count(*) AS row_count,
       CAST(SUM(CAST(sales_amount AS DECIMAL(18,4))) AS DOUBLE) AS amount_total
FROM silver_sales WHERE product_id NOT IN (SELECT product_id FROM silver_products WHERE product_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'customer', customer_id, count(*), CAST(SUM(CAST(sales_amount AS DECIMAL(18,4))) AS DOUBLE)
FROM silver_sales WHERE customer_id NOT IN (SELECT customer_id FROM silver_customers WHERE customer_id IS NOT NULL)
GROUP BY 2
"""

PRICE_CONSISTENCY_BODY_SQL = """
, r AS (SELECT branch_id, CAST(sale_date AS DATE) AS sale_day,
               CAST(sales_amount AS DECIMAL(18,4))
                 - round(CAST(quantity AS DECIMAL(12,0)) * CAST(unit_price AS DECIMAL(24,8)), 2) AS gap
        FROM silver_sales WHERE unit_price IS NOT NULL)
SELECT branch_id, sale_day, count(*) FILTER (WHERE abs(gap) > 0.01) AS inconsistent_rows, count(*) AS checked_rows,
       CAST(SUM(gap) FILTER (WHERE abs(gap) > 0.01) AS DOUBLE) AS amount_gap
FROM r GROUP BY 1, 2 HAVING count(*) FILTER (WHERE abs(gap) > 0.01) > 0
"""

CATALOG_PRICE_DRIFT_BODY_SQL = """
, cat AS (SELECT product_id, branch_id, last_updated, max(unit_price) AS price FROM silver_products
          WHERE product_id IS NOT NULL AND branch_id IS NOT NULL AND last_updated IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT branch_id, product_id, sale_date, unit_price FROM silver_sales
      WHERE sale_date IS NOT NULL AND unit_price IS NOT NULL),
j AS (SELECT s.branch_id, s.product_id, s.unit_price AS sale_price, cat.price AS catalog_price
      FROM s ASOF JOIN cat ON s.product_id = cat.product_id AND s.branch_id = cat.branch_id
                          AND s.sale_date >= cat.last_updated)
SELECT branch_id, product_id, count(*) AS sales_rows,
       count(*) FILTER (WHERE abs(sale_price - catalog_price) > 0.005) AS off_price_rows,
       avg(CASE WHEN catalog_price <> 0 THEN sale_price / catalog_price END) AS mean_ratio
FROM j WHERE catalog_price IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_EMAIL_CLASH_BODY_SQL = """
SELECT email, count(DISTINCT customer_id) AS customer_count, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM silver_customers WHERE email IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
"""

STOCK_LABEL_MISMATCH_BODY_SQL = """
, snap AS (
  SELECT i.branch_id, i.stock_status,
         CASE WHEN i.on_hand_quantity <= i.reorder_level THEN 'reorder_required' ELSE 'healthy' END AS inventory_health
  FROM silver_inventory i LEFT JOIN silver_products p ON i.product_id IS NOT DISTINCT FROM p.product_id)
SELECT branch_id, stock_status, inventory_health, count(*) AS row_count FROM snap
WHERE stock_status IS NOT NULL AND (
  (inventory_health = 'reorder_required' AND stock_status NOT IN ('low_stock', 'out_of_stock'))
  OR (inventory_health = 'healthy' AND stock_status IN ('low_stock', 'out_of_stock')))
GROUP BY 1, 2, 3
"""

FILE_VERSION_CHANGES_SQL = """
WITH v AS (SELECT source_file, batch_id,
                  lag(batch_id) OVER (PARTITION BY source_file ORDER BY batch_id) AS prev
           FROM (SELECT DISTINCT source_file, batch_id FROM raw_sales)),
ch AS (SELECT * FROM v WHERE prev IS NOT NULL),
c AS (SELECT source_file, batch_id, sale_id, sale_date, branch_id, product_id, customer_id, quantity, unit_price, sales_amount, payment_method, count(*) AS n FROM raw_sales GROUP BY ALL),
u AS (SELECT c.source_file, c.batch_id, c.sale_id, c.sale_date, c.branch_id, c.product_id, c.customer_id, c.quantity, c.unit_price, c.sales_amount, c.payment_method, c.n AS n_new, 0 AS n_old
      FROM c JOIN ch ON c.source_file = ch.source_file AND c.batch_id = ch.batch_id
      UNION ALL
      SELECT c.source_file, ch.batch_id, c.sale_id, c.sale_date, c.branch_id, c.product_id, c.customer_id, c.quantity, c.unit_price, c.sales_amount, c.payment_method, 0, c.n
      FROM c JOIN ch ON c.source_file = ch.source_file AND c.batch_id = ch.prev),
g AS (SELECT source_file, batch_id, sale_id, sale_date, branch_id, product_id, customer_id, quantity, unit_price, sales_amount, payment_method, SUM(n_new) AS n_new, SUM(n_old) AS n_old FROM u GROUP BY ALL),
t AS (SELECT source_file, batch_id, SUM(least(n_new, n_old)) AS kept, SUM(n_new - least(n_new, n_old)) AS added,
             SUM(n_old - least(n_new, n_old)) AS removed FROM g GROUP BY 1, 2),
s AS (SELECT source_file, batch_id, count(*) AS changed FROM (
        SELECT source_file, batch_id, sale_id FROM g WHERE sale_id IS NOT NULL GROUP BY 1, 2, 3
        HAVING SUM(n_new) > 0 AND SUM(n_old) > 0 AND bool_or(n_new <> n_old)) GROUP BY 1, 2)
SELECT ch.source_file, ch.batch_id, ch.prev AS previous_batch_id, CAST(COALESCE(t.kept, 0) AS BIGINT) AS kept_rows,
       CAST(COALESCE(t.added, 0) AS BIGINT) AS added_rows, CAST(COALESCE(t.removed, 0) AS BIGINT) AS removed_rows,
       CAST(COALESCE(s.changed, 0) AS BIGINT) AS changed_sale_ids
FROM ch LEFT JOIN t ON t.source_file = ch.source_file AND t.batch_id = ch.batch_id
        LEFT JOIN s ON s.source_file = ch.source_file AND s.batch_id = ch.batch_id
"""
