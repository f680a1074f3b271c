"""Quality metrics and the four warehouse validation checks.

Metrics over several tables are computed in one pass each: every input
contributes a tagged, pre-aggregated row, and one final aggregation turns the
tags into columns. No table is counted by a separate action and nothing is
collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import exact_sum, null_tokens_to_null
from tillflow.functions.cleaning import MONEY_SUM_TYPE
from tillflow.sources.history import current_versions


def _count_table(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows (repeats counted)."""
    out = None
    for name, df in tables.items():
        part = _count_table(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def null_counts(df: DataFrame, columns=("product_id", "customer_id", "sales_amount")) -> list[Column]:
    """Rows where each column is null; 0 on an empty table."""
    return [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns]


def sales_null_profile(raw_sales: DataFrame, silver_sales: DataFrame) -> DataFrame:
    """Null counts before cleaning (current raw rows, tokens mapped) and after."""
    bronze = current_versions(raw_sales).select(
        *[null_tokens_to_null(F.col(c)).alias(c) for c in ("product_id", "customer_id", "sales_amount")]
    )
    layers = []
    for layer, df in (("bronze", bronze), ("silver", silver_sales)):
        layers.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), *null_counts(df)).select(
                F.lit(layer).alias("layer"), "*"
            )
        )
    return layers[0].unionByName(layers[1])


def _scoped(grouped: DataFrame) -> DataFrame:
    """Turn a rollup over branch_id into scope 'branch' and 'all' rows."""
    return grouped.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit("branch")).alias("scope"),
        F.when(F.col("_g") == 0, F.col("branch_id")).alias("branch_id"),
        *[c for c in grouped.columns if c not in ("_g", "branch_id")],
    )


def amount_bounds(silver_sales: DataFrame) -> DataFrame:
    """Smallest and largest amount per branch (null branch its own) and overall."""
    g = silver_sales.rollup("branch_id").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("sales_amount").alias("min_sales_amount"),
        F.max("sales_amount").alias("max_sales_amount"),
    )
    return _scoped(g)


def low_stock_count(silver_inventory: DataFrame) -> DataFrame:
    """Rows the source labels 'low_stock', per branch and overall."""
    g = silver_inventory.rollup("branch_id").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("stock_status") == "low_stock").alias("low_stock_records"),
    )
    return _scoped(g)


def _money(c: str) -> Column:
    return F.col(c).cast(MONEY_SUM_TYPE)


def gold_total(daily_sales: DataFrame, silver_sales: DataFrame) -> DataFrame:
    """Gold grand total against the Silver total it comes from, in one pass."""
    tagged = daily_sales.select(
        F.lit(1).alias("gold"), _money("total_sales_amount").alias("amount")
    ).unionByName(silver_sales.select(F.lit(0).alias("gold"), _money("sales_amount").alias("amount")))
    zero = F.lit(0).cast(MONEY_SUM_TYPE)
    agg = tagged.agg(
        F.count_if(F.col("gold") == 1).alias("daily_sales_rows"),
        F.coalesce(F.sum(F.when(F.col("gold") == 1, F.col("amount"))), zero).alias("g"),
        F.coalesce(F.sum(F.when(F.col("gold") == 0, F.col("amount"))), zero).alias("s"),
    )
    return agg.select(
        "daily_sales_rows",
        F.col("g").cast("double").alias("daily_sales_total"),
        F.col("s").cast("double").alias("silver_total"),
        (F.col("s") - F.col("g")).cast("double").alias("excluded_total"),
    )


def quality_report(
    silver: dict[str, DataFrame],
    daily_sales: DataFrame,
    generated_at: dt.datetime,
    warehouse_target: str,
) -> DataFrame:
    """The quality report as one row of nested structs.

    Every table is read once: each contributes tagged partial metrics to one
    union, and a single aggregation builds the report. Empty tables give zero
    counts, a 0.0 Gold total and null amount bounds.
    """
    sales = silver["sales"].select(
        F.lit("sales").alias("t"),
        F.col("product_id").isNull().alias("np"),
        F.col("customer_id").isNull().alias("nc"),
        F.col("sales_amount").alias("amount"),
        F.lit(None).cast("boolean").alias("low"),
    )

    def plain(name: str, df: DataFrame, low: Column | None = None) -> DataFrame:
        return df.select(
            F.lit(name).alias("t"),
            F.lit(None).cast("boolean").alias("np"),
            F.lit(None).cast("boolean").alias("nc"),
            F.lit(None).cast("double").alias("amount"),
            (low if low is not None else F.lit(None).cast("boolean")).alias("low"),
        )

    gold = daily_sales.select(
        F.lit("gold").alias("t"),
        F.lit(None).cast("boolean").alias("np"),
        F.lit(None).cast("boolean").alias("nc"),
        F.col("total_sales_amount").alias("amount"),
        F.lit(None).cast("boolean").alias("low"),
    )
    rows = (
        sales.unionByName(plain("customers", silver["customers"]))
        .unionByName(plain("products", silver["products"]))
        .unionByName(plain("inventory", silver["inventory"], F.col("stock_status") == "low_stock"))
        .unionByName(gold)
    )

    def is_(name: str) -> Column:
        return F.col("t") == name

    m = rows.agg(
        F.count_if(is_("sales")).alias("sales_rows"),
        F.count_if(is_("sales") & F.col("np")).alias("null_product_id"),
        F.count_if(is_("sales") & F.col("nc")).alias("null_customer_id"),
        F.count_if(is_("sales") & F.col("amount").isNull()).alias("null_sales_amount"),
        F.min(F.when(is_("sales"), F.col("amount"))).alias("min_sales_amount"),
        F.max(F.when(is_("sales"), F.col("amount"))).alias("max_sales_amount"),
        F.count_if(is_("customers")).alias("customers_rows"),
        F.count_if(is_("products")).alias("products_rows"),
        F.count_if(is_("inventory")).alias("inventory_rows"),
        F.count_if(is_("inventory") & F.col("low")).alias("low_stock_records"),
        F.count_if(is_("gold")).alias("daily_sales_rows"),
        F.coalesce(
            F.sum(F.when(is_("gold"), F.col("amount").cast(MONEY_SUM_TYPE))),
            F.lit(0).cast(MONEY_SUM_TYPE),
        ).cast("double").alias("daily_sales_total"),
    )
    stamp = generated_at.astimezone(dt.timezone.utc).isoformat()
    return m.select(
        F.lit(stamp).alias("generated_at"),
        F.lit(warehouse_target).alias("warehouse_target"),
        F.struct(
            F.struct(
                F.col("sales_rows").alias("row_count"),
                "null_product_id",
                "null_customer_id",
                "null_sales_amount",
                "min_sales_amount",
                "max_sales_amount",
            ).alias("sales"),
            F.struct(F.col("customers_rows").alias("row_count")).alias("customers"),
            F.struct(F.col("products_rows").alias("row_count")).alias("products"),
            F.struct(F.col("inventory_rows").alias("row_count"), "low_stock_records").alias("inventory"),
        ).alias("datasets"),
        F.struct("daily_sales_rows", "daily_sales_total").alias("gold"),
    )


# ---------------------------------------------------------------------------
# Warehouse validation checks, run after every load.


def warehouse_null_check(wh_sales: DataFrame) -> DataFrame:
    """Nulls per column as sums of 1/0 flags: null, not 0, on an empty table."""
    return wh_sales.agg(
        *[
            F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"null_{c}")
            for c in ("product_id", "customer_id", "sales_amount")
        ]
    )


def range_violations(wh_sales: DataFrame) -> DataFrame:
    """Rows with a negative amount, a non-positive quantity or a negative price.

    A null never triggers a test. The disjunction reaches the Parquet scan as
    a pushed filter.
    """
    return wh_sales.where(
        (F.col("sales_amount") < 0) | (F.col("quantity") <= 0) | (F.col("unit_price") < 0)
    )


def warehouse_daily_check(wh_sales: DataFrame) -> DataFrame:
    """Daily branch sums of warehouse sales; null days and branches stay."""
    g = wh_sales.groupBy(F.to_date("sale_date").alias("sale_day"), "branch_id").agg(
        exact_sum(F.col("sales_amount")).alias("total_sales_amount"),
        F.sum("quantity").cast("long").alias("total_units_sold"),
    )
    return g.orderBy(F.asc_nulls_last("sale_day"), F.asc_nulls_last("branch_id"))


def count_reconciliation(
    wh_sales: DataFrame, raw_sales: DataFrame, expected_count: int | None = None
) -> DataFrame:
    """Warehouse row count against the landed rows of the files it came from.

    The landed count covers current file versions whose file name occurs in
    the warehouse table; ``expected_count`` replaces it when given. Variance
    is warehouse minus landed, negative when cleaning or dedup removed rows.
    """
    wh = wh_sales.select(F.lit(1).alias("wh"))
    if expected_count is None:
        files = wh_sales.select("source_file").where(F.col("source_file").isNotNull()).distinct()
        landed = current_versions(raw_sales.select("source_file", "batch_id")).join(
            files, "source_file", "left_semi"
        )
        tagged = wh.unionByName(landed.select(F.lit(0).alias("wh")))
        agg = tagged.agg(
            F.count_if(F.col("wh") == 0).alias("bronze_count"),
            F.count_if(F.col("wh") == 1).alias("warehouse_count"),
        )
    else:
        agg = wh.agg(
            F.lit(int(expected_count)).cast("long").alias("bronze_count"),
            F.count(F.lit(1)).alias("warehouse_count"),
        )
    return agg.select(
        "bronze_count",
        "warehouse_count",
        (F.col("warehouse_count") - F.col("bronze_count")).alias("variance"),
    )


def flat_report(report: DataFrame) -> DataFrame:
    """The quality report's metrics as flat columns."""
    d = "datasets"
    return report.select(
        F.col(f"{d}.sales.row_count").alias("sales_row_count"),
        F.col(f"{d}.sales.null_product_id").alias("sales_null_product_id"),
        F.col(f"{d}.sales.null_customer_id").alias("sales_null_customer_id"),
        F.col(f"{d}.sales.null_sales_amount").alias("sales_null_sales_amount"),
        F.col(f"{d}.sales.min_sales_amount").alias("sales_min_amount"),
        F.col(f"{d}.sales.max_sales_amount").alias("sales_max_amount"),
        F.col(f"{d}.customers.row_count").alias("customers_row_count"),
        F.col(f"{d}.products.row_count").alias("products_row_count"),
        F.col(f"{d}.inventory.row_count").alias("inventory_row_count"),
        F.col(f"{d}.inventory.low_stock_records").alias("inventory_low_stock_records"),
        F.col("gold.daily_sales_rows").alias("gold_daily_sales_rows"),
        F.col("gold.daily_sales_total").alias("gold_daily_sales_total"),
    )



# DuckDB statements stating the checks above, used as independent checks.
# Bodies ending in _BODY_SQL read the Silver tables (``silver.SILVER_CTES_SQL``).
AMOUNT_BOUNDS_BODY_SQL = """
SELECT 'branch' AS scope, branch_id, count(*) AS row_count, min(sales_amount) AS min_sales_amount,
       max(sales_amount) AS max_sales_amount
FROM silver_sales GROUP BY branch_id
UNION ALL
SELECT 'all', NULL, count(*), min(sales_amount), max(sales_amount) FROM silver_sales
"""

INVENTORY_AGGREGATE_CHECK_BODY_SQL = """
, rows_made AS (
  SELECT branch_id, on_hand_quantity AS units,
         (SELECT count(*) FROM silver_products p WHERE p.product_id IS NOT DISTINCT FROM i.product_id) AS times
  FROM silver_inventory i)
SELECT branch_id, count(*) AS silver_rows, CAST(sum(greatest(times, 1)) AS BIGINT) AS gold_rows,
       CAST(sum(units) AS BIGINT) AS silver_units, CAST(sum(units * greatest(times, 1)) AS BIGINT) AS gold_units,
       CAST(sum(units * (greatest(times, 1) - 1)) AS BIGINT) AS extra_units,
       count(*) FILTER (WHERE times > 1) AS repeated_rows
FROM rows_made GROUP BY branch_id
"""

LOW_STOCK_COUNT_BODY_SQL = """
SELECT 'branch' AS scope, branch_id, count(*) AS row_count,
       CAST(count(*) FILTER (WHERE stock_status = 'low_stock') AS BIGINT) AS low_stock_records
FROM silver_inventory GROUP BY branch_id
UNION ALL
SELECT 'all', NULL, count(*), CAST(count(*) FILTER (WHERE stock_status = 'low_stock') AS BIGINT)
FROM silver_inventory
"""

GOLD_TOTAL_BODY_SQL = """
, g AS (
  SELECT count(*) AS n, COALESCE(SUM(CAST(amount AS DECIMAL(18,4))), 0) AS total FROM (
    SELECT CAST(SUM(CAST(sales_amount AS DECIMAL(18,4))) AS DOUBLE) AS amount
    FROM silver_sales WHERE sale_date IS NOT NULL AND branch_id IS NOT NULL
    GROUP BY CAST(sale_date AS DATE), branch_id)),
s AS (SELECT COALESCE(SUM(CAST(sales_amount AS DECIMAL(18,4))), 0) AS total FROM silver_sales)
SELECT g.n AS daily_sales_rows, CAST(g.total AS DOUBLE) AS daily_sales_total,
       CAST(s.total AS DOUBLE) AS silver_total, CAST(s.total - g.total AS DOUBLE) AS excluded_total
FROM g, s
"""

WAREHOUSE_NULL_CHECK_SQL = """
SELECT CAST(SUM(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_product_id,
       CAST(SUM(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_customer_id,
       CAST(SUM(CASE WHEN sales_amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_sales_amount
FROM wh_sales
"""

RANGE_VIOLATIONS_SQL = """
SELECT * FROM wh_sales WHERE sales_amount < 0 OR quantity <= 0 OR unit_price < 0
"""

WAREHOUSE_DAILY_CHECK_SQL = """
SELECT CAST(sale_date AS DATE) AS sale_day, branch_id,
       CAST(SUM(CAST(sales_amount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales_amount,
       CAST(SUM(quantity) AS BIGINT) AS total_units_sold
FROM wh_sales GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

COUNT_RECONCILIATION_SQL = """
WITH cur AS (
  SELECT * FROM raw_sales WHERE (source_file, batch_id) IN
    (SELECT (source_file, max(batch_id)) FROM raw_sales GROUP BY source_file)),
b AS (SELECT count(*) AS n FROM cur WHERE source_file IN (SELECT source_file FROM wh_sales)),
w AS (SELECT count(*) AS n FROM wh_sales)
SELECT b.n AS bronze_count, w.n AS warehouse_count, w.n - b.n AS variance FROM b, w
"""

SALES_NULL_PROFILE_BODY_SQL = """
, bronze AS (
  SELECT CASE WHEN product_id IN ({tokens}) THEN NULL ELSE product_id END AS product_id,
         CASE WHEN customer_id IN ({tokens}) THEN NULL ELSE customer_id END AS customer_id,
         CASE WHEN sales_amount IN ({tokens}) THEN NULL ELSE sales_amount END AS sales_amount
  FROM raw_sales WHERE (source_file, batch_id) IN
    (SELECT (source_file, max(batch_id)) FROM raw_sales GROUP BY source_file))
SELECT 'bronze' AS layer, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
       count(*) FILTER (WHERE sales_amount IS NULL) AS null_sales_amount
FROM bronze
UNION ALL
SELECT 'silver', count(*), count(*) FILTER (WHERE product_id IS NULL), count(*) FILTER (WHERE customer_id IS NULL),
       count(*) FILTER (WHERE sales_amount IS NULL)
FROM silver_sales
"""


def sales_null_profile_body_sql() -> str:
    from tillflow.functions import NULL_TOKENS

    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
    return SALES_NULL_PROFILE_BODY_SQL.replace("{tokens}", tokens)


ROW_COUNTS_BODY_SQL = """
SELECT 'silver_sales' AS table_name, count(*) AS row_count FROM silver_sales
UNION ALL SELECT 'silver_products', count(*) FROM silver_products
UNION ALL SELECT 'silver_customers', count(*) FROM silver_customers
UNION ALL SELECT 'silver_inventory', count(*) FROM silver_inventory
UNION ALL SELECT 'daily_sales', count(*) FROM (
  SELECT DISTINCT CAST(sale_date AS DATE), branch_id FROM silver_sales
  WHERE sale_date IS NOT NULL AND branch_id IS NOT NULL)
UNION ALL SELECT 'inventory_snapshot', count(*)
  FROM silver_inventory i LEFT JOIN silver_products p ON i.product_id IS NOT DISTINCT FROM p.product_id
UNION ALL SELECT 'wh_sales', count(*) FROM wh_sales
"""


def inventory_aggregate_check(
    silver_inventory: DataFrame, silver_products: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Rows and units per branch in Silver inventory and in the Gold snapshot made from it.

    A product listed several times repeats its inventory rows in the snapshot; such rows
    are counted as ``repeated_rows``. Branches that agree are listed too.
    """
    listed = silver_products.groupBy(F.col("product_id").alias("listed_id")).agg(F.count("*").alias("times"))
    matched = silver_inventory.join(listed, F.col("product_id").eqNullSafe(F.col("listed_id")), "left")
    units = F.coalesce(F.sum("on_hand_quantity").cast("long"), F.lit(0))
    source = matched.groupBy("branch_id").agg(
        F.count("*").alias("silver_rows"), units.alias("silver_units"), F.count_if(F.col("times") > 1).alias("repeated_rows")
    )
    made = snapshot.groupBy(F.col("branch_id").alias("gold_branch")).agg(F.count("*").alias("gold_rows"), units.alias("gold_units"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return source.join(made, F.col("branch_id").eqNullSafe(F.col("gold_branch")), "left").select(
        "branch_id", "silver_rows", zero("gold_rows"), "silver_units", zero("gold_units"),
        (F.coalesce("gold_units", F.lit(0)) - F.col("silver_units")).alias("extra_units"), "repeated_rows",
    )


def gold_warehouse_drift(daily_sales: DataFrame, wh_sales: DataFrame) -> DataFrame:
    """Per day and branch, Gold daily sales against the warehouse's daily sums.

    Both sides are aggregated first (Gold is already one row per key), then
    full-outer-joined on (sale_day, branch_id); keys present on one side only
    keep nulls on the other. Only non-null keys take part, as in Gold. Rows
    where money or units differ, or where a side is missing, are returned
    with the differences (warehouse minus Gold), so a stale sync or a late
    file shows up by day and branch.
    """
    wh = (
        wh_sales.where(F.col("sale_date").isNotNull() & F.col("branch_id").isNotNull())
        .groupBy(F.to_date("sale_date").alias("sale_day"), "branch_id")
        .agg(
            F.sum(F.col("sales_amount").cast(MONEY_SUM_TYPE)).alias("_wh_amount"),
            F.sum("quantity").cast("long").alias("warehouse_units"),
        )
    )
    g = daily_sales.select(
        "sale_day", "branch_id",
        F.col("total_sales_amount").cast(MONEY_SUM_TYPE).alias("_gold_amount"),
        F.col("total_units_sold").alias("gold_units"),
    )
    j = g.join(wh, ["sale_day", "branch_id"], "full")
    amount_gap = F.col("_wh_amount") - F.col("_gold_amount")
    unit_gap = F.col("warehouse_units") - F.col("gold_units")
    differs = (
        F.col("_wh_amount").isNull() | F.col("_gold_amount").isNull()
        | (amount_gap != 0) | ~F.col("warehouse_units").eqNullSafe(F.col("gold_units"))
    )
    return j.where(differs).select(
        "sale_day",
        "branch_id",
        F.col("_gold_amount").cast("double").alias("gold_amount"),
        F.col("_wh_amount").cast("double").alias("warehouse_amount"),
        amount_gap.cast("double").alias("amount_gap"),
        "gold_units",
        "warehouse_units",
        unit_gap.alias("unit_gap"),
    )


GOLD_WAREHOUSE_DRIFT_BODY_SQL = """
, g AS (
  SELECT CAST(sale_date AS DATE) AS sale_day, branch_id, SUM(CAST(sales_amount AS DECIMAL(18,4))) AS ga,
         CAST(SUM(quantity) AS BIGINT) AS gu
  FROM silver_sales WHERE sale_date IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT CAST(sale_date AS DATE) AS sale_day, branch_id, SUM(CAST(sales_amount AS DECIMAL(18,4))) AS wa,
         CAST(SUM(quantity) AS BIGINT) AS wu
  FROM wh_sales WHERE sale_date IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(g.sale_day, w.sale_day) AS sale_day, COALESCE(g.branch_id, w.branch_id) AS branch_id,
       CAST(g.ga AS DOUBLE) AS gold_amount, CAST(w.wa AS DOUBLE) AS warehouse_amount,
       CAST(w.wa - g.ga AS DOUBLE) AS amount_gap, g.gu AS gold_units, w.wu AS warehouse_units,
       w.wu - g.gu AS unit_gap
FROM g FULL JOIN w ON g.sale_day = w.sale_day AND g.branch_id = w.branch_id
WHERE g.ga IS NULL OR w.wa IS NULL OR w.wa <> g.ga OR g.gu IS DISTINCT FROM w.wu
"""
