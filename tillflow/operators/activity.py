"""How many different customers were active lately, exactly and for every day.

A customer counts on a day when some purchase lies in the window that ends there. Each day with
a purchase therefore covers the days from itself on, up to the window's length or the
customer's next purchase, whichever comes first. No two of these stretches overlap, so adding
one where each begins and taking one off where it ends counts every customer once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import utc_day

WINDOWS = (7, 28, 91)


def activity_days(sales: DataFrame) -> DataFrame:
    """The days on which each customer bought: scope, branch_id, customer_id, day, without repeats.

    Scope 'branch' has a row for each branch, scope 'all' one for the whole chain. Tables of
    several loads may be united and made distinct: they give what all loads give together.
    """
    scopes = F.array(
        F.when(F.col("branch_id").isNotNull(), F.struct(F.lit("branch").alias("scope"), "branch_id")),
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("branch_id")),
    )
    dated = sales.select("branch_id", "customer_id", utc_day(F.col("sale_date")).alias("day")).where("day IS NOT NULL").distinct()
    return dated.select(F.inline(F.array_compact(scopes)), "customer_id", "day").distinct()


def active_customers(days: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Customers active in the last ``windows`` days, for every day of each scope of ``days``.

    One row per scope, branch_id and calendar day from the first to the last day with a sale,
    with a column active_<n>d for each window.
    """
    names = [f"active_{n}d" for n in windows]
    following = F.lead("day").over(Window.partitionBy("scope", "branch_id", "customer_id").orderBy("day"))
    change = lambda day, value: F.struct(day.alias("day"), *[F.lit(value(n)).alias(name) for n, name in zip(windows, names)])
    ends = [F.least(F.date_add("day", n), F.col("following")) for n in windows]
    changes = F.array(change(F.col("day"), lambda n: 1), *[change(end, lambda n, m=m: -int(n == m)) for m, end in zip(windows, ends)])
    moved = days.withColumn("following", following).select("scope", "branch_id", F.inline(changes))
    net = moved.groupBy("scope", "branch_id", "day").agg(*[F.sum(name).alias(name) for name in names])
    spans = days.groupBy("scope", "branch_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("scope", "branch_id", F.explode(F.sequence("first", "last")).alias("day"))
    same = calendar["scope"].eqNullSafe(net["scope"]) & calendar["branch_id"].eqNullSafe(net["branch_id"]) & (calendar["day"] == net["day"])
    joined = calendar.join(net, same, "left").select(calendar["scope"], calendar["branch_id"], calendar["day"], *names)
    so_far = Window.partitionBy("scope", "branch_id").orderBy("day")
    return joined.select("scope", "branch_id", "day", *[F.sum(F.coalesce(name, F.lit(0))).over(so_far).alias(name) for name in names])


ACTIVE_CUSTOMERS_BODY_SQL = """
, days AS (
  SELECT DISTINCT 'all' AS scope, CAST(NULL AS VARCHAR) AS branch_id, customer_id, CAST(sale_date AS DATE) AS day
  FROM silver_sales WHERE sale_date IS NOT NULL
  UNION ALL SELECT DISTINCT 'branch', branch_id, customer_id, CAST(sale_date AS DATE)
  FROM silver_sales WHERE sale_date IS NOT NULL AND branch_id IS NOT NULL),
calendar AS (
  SELECT scope, branch_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM days GROUP BY 1, 2)
SELECT c.scope, c.branch_id, c.day, count(DISTINCT customer_id) FILTER (d.day > c.day - 7) AS active_7d,
       count(DISTINCT customer_id) FILTER (d.day > c.day - 28) AS active_28d, count(DISTINCT customer_id) AS active_91d
FROM calendar c LEFT JOIN days d ON d.scope = c.scope AND d.branch_id IS NOT DISTINCT FROM c.branch_id
  AND d.day <= c.day AND d.day > c.day - 91
GROUP BY 1, 2, 3
"""
