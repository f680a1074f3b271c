"""Sales analytics over Silver and Gold tables.

Most reports first aggregate sales to the grain they need (a partial hash
aggregation runs before each shuffle), and only then join or rank the much
smaller result. Windows always run over per-branch or per-key series whose
length is bounded by the calendar or the catalogue, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import exact_sum, utc_day, utc_month
from tillflow.functions.cleaning import MONEY_SUM_TYPE
from tillflow.operators.entities import pick_winner
from tillflow.operators.ranking import count_smaller
from tillflow.settings import shared_root


def _dec(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(MONEY_SUM_TYPE)


def latest_categories(silver_products: DataFrame) -> DataFrame:
    """One category per product_id: from its newest landed listing."""
    rows = silver_products.where(F.col("product_id").isNotNull()).select(
        "product_id", "batch_id", "source_file", "category"
    )
    return pick_winner(rows, ["product_id"], ["batch_id", "source_file", "category"]).select(
        "product_id", "category"
    )


def category_daily_sales(silver_sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Daily revenue, units and lines per branch and product category.

    Sales are first reduced to (day, branch, product); only that result is
    joined to the one-row-per-product category table.
    """
    per_product = (
        silver_sales.select(utc_day(F.col("sale_date")).alias("sale_day"), "branch_id", "product_id",
                            "quantity", "sales_amount")
        .where(F.col("sale_day").isNotNull() & F.col("branch_id").isNotNull())
        .groupBy("sale_day", "branch_id", "product_id")
        .agg(
            F.sum(_dec("sales_amount")).alias("amount"),
            F.sum("quantity").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    cats = latest_categories(silver_products)
    joined = per_product.join(cats, "product_id", "left")
    return joined.groupBy("sale_day", "branch_id", "category").agg(
        F.sum("amount").cast("double").alias("total_sales_amount"),
        F.sum("units").cast("long").alias("total_units_sold"),
        F.sum("lines").cast("long").alias("line_count"),
    )


def branch_month_rollup(daily_sales: DataFrame) -> DataFrame:
    """Monthly totals per branch, per month and overall, in one rollup."""
    g = (
        daily_sales.withColumn("month", utc_month(F.col("sale_day")))
        .rollup("month", "branch_id")
        .agg(
            F.grouping_id().alias("_g"),
            F.sum(_dec("total_sales_amount")).cast("double").alias("total_sales_amount"),
            F.sum("total_units_sold").cast("long").alias("total_units_sold"),
            F.count_distinct("sale_day").alias("active_days"),
            F.sum("transaction_count").cast("long").alias("transaction_count"),
        )
    )
    level = (
        F.when(F.col("_g") == 0, "branch_month").when(F.col("_g") == 1, "month").otherwise("all")
    )
    return g.select(
        level.alias("level"),
        "month",
        "branch_id",
        "total_sales_amount",
        "total_units_sold",
        "active_days",
        "transaction_count",
    )


def customer_sales_summary(silver_sales: DataFrame, customer_latest: DataFrame) -> DataFrame:
    """Spend, visits and activity span per customer, with the current tier."""
    per_customer = silver_sales.groupBy("customer_id").agg(
        F.count_distinct("sale_id").alias("transactions"),
        F.count(F.lit(1)).alias("lines"),
        exact_sum(F.col("sales_amount")).alias("total_spend"),
        F.sum("quantity").cast("long").alias("units"),
        F.min("sale_date").alias("first_sale_at"),
        F.max("sale_date").alias("last_sale_at"),
    )
    tiers = customer_latest.select("customer_id", "loyalty_tier")
    return per_customer.join(tiers, "customer_id", "left")


def branch_product_revenue(silver_sales: DataFrame) -> DataFrame:
    return (
        silver_sales.where(F.col("branch_id").isNotNull())
        .groupBy("branch_id", "product_id")
        .agg(exact_sum(F.col("sales_amount")).alias("revenue"), F.sum("quantity").cast("long").alias("units"))
    )


def top_products_by_branch(silver_sales: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue per branch; ties at the cut all stay."""
    rev = branch_product_revenue(silver_sales)
    w = Window.partitionBy("branch_id").orderBy(F.desc("revenue"))
    ranked = rev.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("branch_id", "product_id", "revenue", "units", "rank")


def payment_mix(silver_sales: DataFrame) -> DataFrame:
    """Share of transactions and money by payment method per branch and month.

    Lines are summed up to one row per sale and method. Each sale counts for the month at the
    first of its methods, so the monthly totals follow from the few rows per method.
    """
    rows = silver_sales.where(F.col("sale_date").isNotNull() & F.col("branch_id").isNotNull()).select(
        "branch_id", utc_month(F.col("sale_date")).alias("month"), "payment_method", "sale_id",
        "sales_amount",
    )
    sale = Window.partitionBy("branch_id", "month", "sale_id").orderBy("payment_method")
    per_sale = rows.groupBy("branch_id", "month", "sale_id", "payment_method").agg(
        F.sum(_dec("sales_amount")).alias("_amount")
    ).withColumn("_first", F.row_number().over(sale) == 1)
    by_method = per_sale.groupBy("branch_id", "month", "payment_method").agg(
        F.count("sale_id").alias("transactions"),
        F.count_if(F.col("_first") & F.col("sale_id").isNotNull()).alias("_firsts"),
        F.sum("_amount").alias("_amount"),
    )
    month = Window.partitionBy("branch_id", "month")
    share = by_method.withColumns({"_all_tx": F.sum("_firsts").over(month), "_all_amount": F.sum("_amount").over(month)})
    return share.select(
        "branch_id",
        "month",
        "payment_method",
        "transactions",
        F.col("_amount").cast("double").alias("amount"),
        (F.col("transactions") / F.col("_all_tx")).alias("transaction_share"),
        F.when(F.col("_all_amount") != 0, F.col("_amount").cast("double") / F.col("_all_amount").cast("double"))
        .alias("amount_share"),
    )


def hourly_sales_profile(silver_sales: DataFrame) -> DataFrame:
    """Lines, transactions and money by UTC weekday (1 = Monday) and hour."""
    rows = silver_sales.where(F.col("sale_date").isNotNull() & F.col("branch_id").isNotNull())
    return rows.groupBy(
        "branch_id",
        (F.weekday("sale_date") + 1).cast("int").alias("weekday"),
        F.hour("sale_date").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sale_id").alias("transactions"),
        exact_sum(F.col("sales_amount")).alias("amount"),
    )


def branch_calendar(daily_sales: DataFrame) -> DataFrame:
    """Every calendar day of each branch's active range (first to last sale_day)."""
    span = daily_sales.groupBy("branch_id").agg(F.min("sale_day").alias("_a"), F.max("sale_day").alias("_b"))
    return span.select("branch_id", F.explode(F.sequence("_a", "_b")).alias("day"))


def rolling_7day_sales(daily_sales: DataFrame) -> DataFrame:
    """Trailing seven-day revenue and transactions for every day of each branch."""
    days = branch_calendar(daily_sales)
    d = daily_sales.select(
        "branch_id", F.col("sale_day").alias("day"), "total_sales_amount", "transaction_count"
    )
    filled = days.join(d, ["branch_id", "day"], "left")
    w = Window.partitionBy("branch_id").orderBy("day").rowsBetween(-6, 0)
    return filled.select(
        "branch_id",
        "day",
        F.coalesce(F.sum(_dec("total_sales_amount")).over(w), F.lit(0).cast(MONEY_SUM_TYPE))
        .cast("double").alias("amount_7d"),
        F.coalesce(F.sum("transaction_count").over(w), F.lit(0)).cast("long").alias("transactions_7d"),
        F.count("transaction_count").over(w).cast("int").alias("days_with_sales_7d"),
    )


def branch_month_rank(daily_sales: DataFrame) -> DataFrame:
    """Monthly revenue rank of each branch and change on the previous month."""
    monthly = (
        daily_sales.groupBy(utc_month(F.col("sale_day")).alias("month"), "branch_id")
        .agg(F.sum(_dec("total_sales_amount")).cast("double").alias("revenue"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("revenue"))
    ranked = monthly.withColumn("rank", F.rank().over(w).cast("int")).withColumn(
        "dense_rank", F.dense_rank().over(w).cast("int")
    )
    prev = monthly.select(
        F.add_months("month", 1).alias("month"), "branch_id", F.col("revenue").alias("prev_revenue")
    )
    j = ranked.join(prev, ["month", "branch_id"], "left")
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return j.select("month", "branch_id", "revenue", "rank", "dense_rank", "prev_revenue", growth.alias("growth"))


def daily_distinct_customers(silver_sales: DataFrame) -> DataFrame:
    """Exact distinct customers per branch and day, and per branch over all days.

    One scan with two grouping sets; the distinct count is planned as an
    aggregation on (branch, day, customer) first, which spreads a hot
    branch across tasks.
    """
    rows = silver_sales.where(F.col("branch_id").isNotNull() & F.col("sale_date").isNotNull()).select(
        "branch_id", utc_day(F.col("sale_date")).alias("sale_day"), "customer_id"
    )
    g = rows.groupingSets([["branch_id", "sale_day"], ["branch_id"]], "branch_id", "sale_day").agg(
        F.count_distinct("customer_id").alias("customers")
    )
    return g.select("branch_id", "sale_day", "customers")


def returns_summary(silver_sales: DataFrame) -> DataFrame:
    """Refund lines and money per branch and month."""
    rows = silver_sales.where(F.col("branch_id").isNotNull() & F.col("sale_date").isNotNull())
    is_return = (F.col("sales_amount") < 0) | (F.col("quantity") < 0)
    zero = F.lit(0).cast(MONEY_SUM_TYPE)
    g = rows.groupBy("branch_id", utc_month(F.col("sale_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_return).alias("return_lines"),
        F.coalesce(F.sum(F.when(F.col("sales_amount") < 0, _dec("sales_amount"))), zero)
        .cast("double").alias("refund_amount"),
        F.coalesce(F.sum(F.when(F.col("sales_amount") > 0, _dec("sales_amount"))), zero)
        .cast("double").alias("gross_amount"),
    )
    return g.withColumn("return_rate", F.col("return_lines") / F.col("lines"))


def branch_day_gaps(daily_sales: DataFrame) -> DataFrame:
    """Runs of days without sales inside each branch's active period."""
    days = daily_sales.select("branch_id", "sale_day").where(F.col("branch_id").isNotNull()).distinct()
    w = Window.partitionBy("branch_id").orderBy("sale_day")
    nxt = days.withColumn("_next", F.lead("sale_day").over(w))
    gaps = nxt.where(F.datediff("_next", "sale_day") > 1)
    return gaps.select(
        "branch_id",
        F.date_add("sale_day", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "sale_day") - 1).cast("int").alias("gap_days"),
    )


def _score(smaller: Column, n: Column) -> Column:
    return (F.lit(1) + F.floor(F.lit(5) * smaller / n)).cast("int")


def rfm_segments(silver_sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 per customer.

    A score counts the customers ranked strictly worse; ties share a score.
    The three counts come from one range-partitioned histogram of
    (metric, value) pairs (see ``ranking``), so no step sorts all customers
    in one task.
    """
    rows = silver_sales.where(F.col("sale_date").isNotNull()).select(
        "customer_id", utc_day(F.col("sale_date")).alias("day"), "sale_id", "sales_amount"
    )
    ref_day = rows.select(F.max("day")).scalar()
    per = rows.groupBy("customer_id").agg(
        F.datediff(ref_day, F.max("day")).cast("int").alias("recency_days"),
        F.count_distinct("sale_id").alias("frequency"),
        exact_sum(F.col("sales_amount")).alias("monetary"),
    )
    # One row per customer, read by the count and the three rankings below.
    shared_root(per.sparkSession)
    per = per.checkpoint(eager=True)
    n = per.select(F.count(F.lit(1))).scalar()
    metrics = per.select(
        F.explode(
            F.array(
                F.struct(F.lit("r").alias("metric"), (-F.col("recency_days")).cast("double").alias("value")),
                F.struct(F.lit("f").alias("metric"), F.col("frequency").cast("double").alias("value")),
                F.struct(F.lit("m").alias("metric"), F.col("monetary").alias("value")),
            )
        ).alias("_s")
    ).select("_s.*")
    smaller = count_smaller(metrics, "value", ["metric"])

    def rank_of(metric: str, name: str) -> DataFrame:
        return smaller.where(F.col("metric") == metric).select(
            F.col("value").alias(f"{name}_v"), F.col("smaller").alias(name)
        )

    j = (
        per.join(rank_of("r", "_a"), (-F.col("recency_days")).cast("double") == F.col("_a_v"))
        .join(rank_of("f", "_b"), F.col("frequency").cast("double") == F.col("_b_v"))
        .join(rank_of("m", "_c"), F.col("monetary") == F.col("_c_v"))
    )
    return j.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        _score(F.col("_a"), n).alias("r_score"),
        _score(F.col("_b"), n).alias("f_score"),
        _score(F.col("_c"), n).alias("m_score"),
    )


def stock_cover_days(inventory_latest: DataFrame, silver_sales: DataFrame, window_days: int = 28) -> DataFrame:
    """Days of stock left per branch and product at the last four weeks' rate."""
    days = silver_sales.select("branch_id", "product_id", utc_day(F.col("sale_date")).alias("day"), "quantity")
    ref_day = days.select(F.max("day")).scalar()
    recent = days.where(
        (F.col("day") >= F.date_sub(ref_day, window_days - 1)) & (F.col("day") <= ref_day)
    )
    units = recent.groupBy("branch_id", "product_id").agg(F.sum("quantity").alias("_units"))
    inv = inventory_latest.where(F.col("branch_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "branch_id", "product_id", "on_hand_quantity"
    )
    j = inv.join(units, ["branch_id", "product_id"], "left")
    u = F.coalesce(F.col("_units"), F.lit(0)).cast("long")
    avg = u / F.lit(float(window_days))
    return j.select(
        "branch_id",
        "product_id",
        "on_hand_quantity",
        u.alias("units_28d"),
        avg.alias("avg_daily_units"),
        F.when(avg > 0, F.col("on_hand_quantity") / avg).alias("cover_days"),
    )


def reorder_candidates(stock_cover: DataFrame, inventory_latest: DataFrame) -> DataFrame:
    """Items needing reorder, ranked within each branch by recent demand."""
    inv = inventory_latest.select("branch_id", "product_id", "reorder_level", "inventory_health")
    j = stock_cover.join(inv, ["branch_id", "product_id"]).where(F.col("inventory_health") == "reorder_required")
    w = Window.partitionBy("branch_id").orderBy(F.desc("units_28d"))
    return j.select(
        "branch_id",
        "product_id",
        "on_hand_quantity",
        "reorder_level",
        "units_28d",
        "cover_days",
        F.rank().over(w).cast("int").alias("demand_rank"),
    )


# DuckDB statements over the Silver tables (see ``silver.SILVER_CTES_SQL``),
# used as independent checks.
HOURLY_SALES_PROFILE_BODY_SQL = """
SELECT branch_id, CAST(isodow(sale_date) AS INTEGER) AS weekday, CAST(hour(sale_date) AS INTEGER) AS hour,
       count(*) AS lines, count(DISTINCT sale_id) AS transactions,
       CAST(SUM(CAST(sales_amount AS DECIMAL(18,4))) AS DOUBLE) AS amount
FROM silver_sales WHERE sale_date IS NOT NULL AND branch_id IS NOT NULL
GROUP BY 1, 2, 3
"""

RETURNS_SUMMARY_BODY_SQL = """
SELECT branch_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE sales_amount < 0 OR quantity < 0) AS return_lines,
       CAST(COALESCE(SUM(CAST(sales_amount AS DECIMAL(18,4))) FILTER (WHERE sales_amount < 0), 0) AS DOUBLE)
         AS refund_amount,
       CAST(COALESCE(SUM(CAST(sales_amount AS DECIMAL(18,4))) FILTER (WHERE sales_amount > 0), 0) AS DOUBLE)
         AS gross_amount,
       (count(*) FILTER (WHERE sales_amount < 0 OR quantity < 0)) / count(*) AS return_rate
FROM silver_sales WHERE branch_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_BRANCH_BODY_SQL = """
SELECT * FROM (
  SELECT branch_id, product_id, revenue, units,
         CAST(rank() OVER (PARTITION BY branch_id ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM (SELECT branch_id, product_id,
               CAST(SUM(CAST(sales_amount AS DECIMAL(18,4))) AS DOUBLE) AS revenue,
               CAST(SUM(quantity) AS BIGINT) AS units
        FROM silver_sales WHERE branch_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""

CUSTOMER_SALES_SUMMARY_BODY_SQL = """
, latest AS (
  SELECT customer_id, loyalty_tier FROM silver_customers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_id DESC, source_file DESC,
    first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
    phone DESC NULLS LAST, loyalty_tier DESC NULLS LAST, branch_id DESC NULLS LAST,
    created_at DESC NULLS LAST) = 1)
SELECT s.customer_id, count(DISTINCT sale_id) AS transactions, count(*) AS lines,
       CAST(SUM(CAST(sales_amount AS DECIMAL(18,4))) AS DOUBLE) AS total_spend,
       CAST(SUM(quantity) AS BIGINT) AS units, min(sale_date) AS first_sale_at,
       max(sale_date) AS last_sale_at, any_value(l.loyalty_tier) AS loyalty_tier
FROM silver_sales s LEFT JOIN latest l ON s.customer_id = l.customer_id
GROUP BY s.customer_id
"""

CATEGORY_DAILY_SALES_BODY_SQL = """
, cats AS (
  SELECT product_id, category FROM silver_products WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id
                             ORDER BY batch_id DESC, source_file DESC, category DESC NULLS LAST) = 1)
SELECT CAST(s.sale_date AS DATE) AS sale_day, s.branch_id, c.category,
       CAST(SUM(CAST(s.sales_amount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales_amount,
       CAST(SUM(s.quantity) AS BIGINT) AS total_units_sold, count(*) AS line_count
FROM silver_sales s LEFT JOIN cats c ON s.product_id = c.product_id
WHERE s.sale_date IS NOT NULL AND s.branch_id IS NOT NULL
GROUP BY 1, 2, 3
"""

_DAILY_CTE_SQL = """
, daily_sales AS (
  SELECT CAST(sale_date AS DATE) AS sale_day, branch_id,
         CAST(SUM(CAST(sales_amount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales_amount,
         CAST(SUM(quantity) AS BIGINT) AS total_units_sold,
         count(DISTINCT sale_id) AS transaction_count
  FROM silver_sales WHERE sale_date IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1, 2)
"""

BRANCH_MONTH_ROLLUP_BODY_SQL = _DAILY_CTE_SQL + """
, d AS (SELECT *, CAST(date_trunc('month', sale_day) AS DATE) AS month FROM daily_sales)
SELECT 'branch_month' AS level, month, branch_id,
       CAST(SUM(CAST(total_sales_amount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales_amount,
       CAST(SUM(total_units_sold) AS BIGINT) AS total_units_sold,
       count(DISTINCT sale_day) AS active_days, CAST(SUM(transaction_count) AS BIGINT) AS transaction_count
FROM d GROUP BY month, branch_id
UNION ALL
SELECT 'month', month, NULL, CAST(SUM(CAST(total_sales_amount AS DECIMAL(18,4))) AS DOUBLE),
       CAST(SUM(total_units_sold) AS BIGINT), count(DISTINCT sale_day), CAST(SUM(transaction_count) AS BIGINT)
FROM d GROUP BY month
UNION ALL
SELECT 'all', NULL, NULL, CAST(SUM(CAST(total_sales_amount AS DECIMAL(18,4))) AS DOUBLE),
       CAST(SUM(total_units_sold) AS BIGINT), count(DISTINCT sale_day), CAST(SUM(transaction_count) AS BIGINT)
FROM d
"""

PAYMENT_MIX_BODY_SQL = """
, r AS (SELECT branch_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, payment_method, sale_id,
               CAST(sales_amount AS DECIMAL(18,4)) AS amount
        FROM silver_sales WHERE sale_date IS NOT NULL AND branch_id IS NOT NULL),
m AS (SELECT branch_id, month, payment_method, count(DISTINCT sale_id) AS transactions, SUM(amount) AS amount
      FROM r GROUP BY 1, 2, 3),
t AS (SELECT branch_id, month, count(DISTINCT sale_id) AS tx, SUM(amount) AS amount FROM r GROUP BY 1, 2)
SELECT m.branch_id, m.month, m.payment_method, m.transactions, CAST(m.amount AS DOUBLE) AS amount,
       m.transactions / t.tx AS transaction_share,
       CASE WHEN t.amount <> 0 THEN CAST(m.amount AS DOUBLE) / CAST(t.amount AS DOUBLE) END AS amount_share
FROM m JOIN t ON m.branch_id = t.branch_id AND m.month = t.month
"""

DAILY_DISTINCT_CUSTOMERS_BODY_SQL = """
, r AS (SELECT branch_id, CAST(sale_date AS DATE) AS sale_day, customer_id FROM silver_sales
        WHERE branch_id IS NOT NULL AND sale_date IS NOT NULL)
SELECT branch_id, sale_day, count(DISTINCT customer_id) AS customers FROM r GROUP BY 1, 2
UNION ALL
SELECT branch_id, NULL, count(DISTINCT customer_id) FROM r GROUP BY 1
"""

ROLLING_7DAY_SALES_BODY_SQL = _DAILY_CTE_SQL + """
, span AS (SELECT branch_id, min(sale_day) AS a, max(sale_day) AS b FROM daily_sales GROUP BY 1),
days AS (SELECT branch_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT d.branch_id, d.day,
       CAST(COALESCE(SUM(CAST(x.total_sales_amount AS DECIMAL(18,4))), 0) AS DOUBLE) AS amount_7d,
       CAST(COALESCE(SUM(x.transaction_count), 0) AS BIGINT) AS transactions_7d,
       CAST(count(x.sale_day) AS INTEGER) AS days_with_sales_7d
FROM days d LEFT JOIN daily_sales x
  ON x.branch_id = d.branch_id AND x.sale_day BETWEEN d.day - INTERVAL 6 DAY AND d.day
GROUP BY 1, 2
"""

BRANCH_MONTH_RANK_BODY_SQL = _DAILY_CTE_SQL + """
, m AS (SELECT CAST(date_trunc('month', sale_day) AS DATE) AS month, branch_id,
               CAST(SUM(CAST(total_sales_amount AS DECIMAL(18,4))) AS DOUBLE) AS revenue
        FROM daily_sales GROUP BY 1, 2)
SELECT m.month, m.branch_id, m.revenue,
       CAST(rank() OVER (PARTITION BY m.month ORDER BY m.revenue DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY m.month ORDER BY m.revenue DESC) AS INTEGER) AS dense_rank,
       p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0 THEN (m.revenue - p.revenue) / p.revenue END AS growth
FROM m LEFT JOIN m p ON p.branch_id = m.branch_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""

BRANCH_DAY_GAPS_BODY_SQL = _DAILY_CTE_SQL + """
, d AS (SELECT branch_id, sale_day, lead(sale_day) OVER (PARTITION BY branch_id ORDER BY sale_day) AS nxt
        FROM daily_sales)
SELECT branch_id, CAST(sale_day + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(nxt - INTERVAL 1 DAY AS DATE) AS gap_end, CAST(date_diff('day', sale_day, nxt) - 1 AS INTEGER) AS gap_days
FROM d WHERE date_diff('day', sale_day, nxt) > 1
"""

RFM_SEGMENTS_BODY_SQL = """
, r AS (SELECT * FROM silver_sales WHERE sale_date IS NOT NULL),
c AS (SELECT customer_id,
             CAST(date_diff('day', max(CAST(sale_date AS DATE)), (SELECT max(CAST(sale_date AS DATE)) FROM r)) AS INTEGER)
               AS recency_days,
             count(DISTINCT sale_id) AS frequency,
             CAST(SUM(CAST(sales_amount AS DECIMAL(18,4))) AS DOUBLE) AS monetary
      FROM r GROUP BY 1),
n AS (SELECT count(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (count(*) OVER (ORDER BY recency_days DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            - count(*) OVER (PARTITION BY recency_days)) / (SELECT n FROM n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (count(*) OVER (ORDER BY frequency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            - count(*) OVER (PARTITION BY frequency)) / (SELECT n FROM n)) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (count(*) OVER (ORDER BY monetary RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            - count(*) OVER (PARTITION BY monetary)) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM c
"""

_INVENTORY_LATEST_CTE_SQL = """
, inv AS (
  SELECT branch_id, product_id, on_hand_quantity, reorder_level,
         CASE WHEN on_hand_quantity <= reorder_level THEN 'reorder_required' ELSE 'healthy' END AS health
  FROM silver_inventory
  QUALIFY row_number() OVER (PARTITION BY branch_id, product_id ORDER BY updated_at DESC NULLS LAST,
    batch_id DESC, inventory_id DESC NULLS LAST, on_hand_quantity DESC, reorder_level DESC,
    stock_status DESC NULLS LAST, source_file DESC) = 1),
ref AS (SELECT max(CAST(sale_date AS DATE)) AS d FROM silver_sales),
units AS (SELECT branch_id, product_id, SUM(quantity) AS u FROM silver_sales, ref
          WHERE CAST(sale_date AS DATE) BETWEEN ref.d - INTERVAL 27 DAY AND ref.d GROUP BY 1, 2),
cover AS (
  SELECT i.branch_id, i.product_id, i.on_hand_quantity, i.reorder_level, i.health,
         CAST(COALESCE(u.u, 0) AS BIGINT) AS units_28d, COALESCE(u.u, 0) / 28.0 AS avg_daily_units,
         CASE WHEN COALESCE(u.u, 0) / 28.0 > 0 THEN i.on_hand_quantity / (COALESCE(u.u, 0) / 28.0) END AS cover_days
  FROM inv i LEFT JOIN units u ON i.branch_id = u.branch_id AND i.product_id = u.product_id
  WHERE i.branch_id IS NOT NULL AND i.product_id IS NOT NULL)
"""

STOCK_COVER_DAYS_BODY_SQL = _INVENTORY_LATEST_CTE_SQL + """
SELECT branch_id, product_id, on_hand_quantity, units_28d, avg_daily_units, cover_days FROM cover
"""

REORDER_CANDIDATES_BODY_SQL = _INVENTORY_LATEST_CTE_SQL + """
SELECT branch_id, product_id, on_hand_quantity, reorder_level, units_28d, cover_days,
       CAST(rank() OVER (PARTITION BY branch_id ORDER BY units_28d DESC) AS INTEGER) AS demand_rank
FROM cover WHERE health = 'reorder_required'
"""
