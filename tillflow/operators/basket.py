"""Market-basket counts: products bought together in one transaction.

A basket is the set of distinct products of one sale_id. Pairs are counted
per basket after two prunings that cannot change any reported count: products
in fewer baskets than the support threshold are dropped, then baskets left
with fewer than two products. A basket's pairs are bounded by its distinct
products (at most the catalogue), not by its number of lines, and the pair
counts are combined map-side before the shuffle. A wide basket is paired part by
part: each part of its products meets all of them in a group of its own, so no
task holds all pairs of one basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.settings import shared_root

PART_PRODUCTS = 256  # products of a basket that are paired in one group


def baskets(silver_sales: DataFrame) -> DataFrame:
    """Distinct (sale_id, product_id) memberships, written once to the checkpoint folder.

    The pair count reads them three times (product support, basket size, the
    pairing itself); materialising them once keeps the sales scan and cleaning
    from running three times.
    """
    shared_root(silver_sales.sparkSession)
    return (
        silver_sales.select("sale_id", "product_id")
        .where(F.col("sale_id").isNotNull() & F.col("product_id").isNotNull())
        .distinct()
        .checkpoint(eager=True)
    )


def product_pair_counts(silver_sales: DataFrame, min_transactions: int = 2) -> DataFrame:
    """Unordered product pairs (a < b) sharing at least ``min_transactions`` baskets."""
    return pair_counts(baskets(silver_sales), min_transactions)


def pair_counts(b: DataFrame, min_transactions: int = 2) -> DataFrame:
    """Pair counts over (sale_id, product_id) memberships."""
    frequent = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") >= min_transactions
    )
    kept = b.join(frequent.select("product_id"), "product_id", "left_semi")
    pairs = basket_pairs(kept)
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("transactions"))
    return counts.where(F.col("transactions") >= min_transactions)


def basket_pairs(b: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Every pair of products of each basket (sale_id, part, product_a < product_b)."""
    sizes = b.groupBy("sale_id").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") >= 2)
    parts = F.ceil(F.col("_size") / part_products)
    sized = b.join(sizes.select("sale_id", parts.alias("_parts")), "sale_id")
    left = sized.select("sale_id", F.pmod(F.xxhash64("product_id"), "_parts").alias("part"), F.col("product_id").alias("product_a"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    right = sized.select("sale_id", every.alias("part"), F.col("product_id").alias("product_b"))
    return left.join(right, ["sale_id", "part"]).where(F.col("product_a") < F.col("product_b"))


def association_rules(silver_sales: DataFrame, min_pair_count: int = 3) -> DataFrame:
    """One-to-one rules A -> B with support, confidence and lift, both directions."""
    b = baskets(silver_sales)
    # Silver sales always have a sale_id and a product_id, so every sale has a basket.
    n_baskets = b.select(F.count_distinct("sale_id")).scalar()
    per_product = b.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    pairs = pair_counts(b, min_pair_count)
    both = pairs.select(
        F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "transactions"
    ).unionByName(
        pairs.select(
            F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "transactions"
        )
    )
    ante = per_product.select(F.col("product_id").alias("antecedent"), F.col("baskets").alias("_ba"))
    cons = per_product.select(F.col("product_id").alias("consequent"), F.col("baskets").alias("_bc"))
    j = both.join(ante, "antecedent").join(cons, "consequent")
    support = F.col("transactions") / n_baskets
    confidence = F.col("transactions") / F.col("_ba")
    lift = confidence / (F.col("_bc") / n_baskets)
    return j.select(
        "antecedent",
        "consequent",
        F.col("transactions").alias("pair_count"),
        support.alias("support"),
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


# DuckDB statements over Silver sales (see ``silver.SILVER_CTES_SQL``), used as
# independent checks.
PRODUCT_PAIR_COUNTS_BODY_SQL = """
, b AS (SELECT DISTINCT sale_id, product_id FROM silver_sales)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS transactions
FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

ASSOCIATION_RULES_BODY_SQL = """
, b AS (SELECT DISTINCT sale_id, product_id FROM silver_sales),
n AS (SELECT count(DISTINCT sale_id) AS n FROM silver_sales),
p AS (SELECT product_id, count(*) AS k FROM b GROUP BY 1),
pairs AS (SELECT x.product_id AS a, y.product_id AS c, count(*) AS pc
          FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id <> y.product_id
          GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT a AS antecedent, c AS consequent, pc AS pair_count, pc / n.n AS support, pc / pa.k AS confidence,
       (pc / pa.k) / (pc2.k / n.n) AS lift
FROM pairs JOIN p pa ON pa.product_id = a JOIN p pc2 ON pc2.product_id = c, n
"""
