"""Cheap approximate summaries and a stratified random sample of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import utc_month
from tillflow.operators.ranking import weight_before


def approx_distinct_customers(silver_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per branch and UTC month.

    Each task keeps a fixed-size sketch per group, so the cost does not grow
    with the number of customers; ``rsd`` is the relative standard deviation.
    """
    rows = silver_sales.where(F.col("branch_id").isNotNull() & F.col("sale_date").isNotNull())
    return rows.groupBy("branch_id", utc_month(F.col("sale_date")).alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers")
    )


def approx_amount_quantiles(silver_sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per branch.

    Greenwald-Khanna summaries merged across tasks; rank error is at most
    ``1 / accuracy`` of the branch's lines, and each answer is an actual amount.
    """
    rows = silver_sales.where(F.col("branch_id").isNotNull() & F.col("sales_amount").isNotNull())
    q = rows.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "branch_id", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_hitter_products(silver_sales: DataFrame, share: float = 0.001) -> DataFrame:
    """Products holding at least ``share`` of all sales lines.

    Counting lines per product is one hash aggregation with map-side combine,
    the same single pass a frequency sketch would make, and it gives exact
    counts; the reported ``approx_lines`` is therefore the true count.
    """
    counts = silver_sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = counts.select(F.sum("approx_lines")).scalar()
    return counts.where(F.col("approx_lines") >= F.lit(share) * total)


_UNIT = float(2**53)


def _uniform(seed: int, cols: list[str]):
    """A value in [0, 1) that is a fixed pseudo-random function of seed and row."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_UNIT)


def stratified_sample(
    silver_sales: DataFrame,
    seed: int,
    stratum: str = "branch_id",
    fraction: float = 0.01,
    minimum: int = 20,
) -> DataFrame:
    """Exactly min(m, max(minimum, ceil(fraction * m))) random rows per stratum.

    Every row gets a seeded pseudo-random key, equal rows one each by their copy number. A first filter keeps each row
    with a probability a little above the stratum's sampling rate, so only
    about the sample's size is shuffled; a stratum whose filter happened to
    keep too few rows falls back to all its rows. The rows with the smallest
    keys are then taken exactly, using range-partitioned positions so a large
    stratum is spread over many tasks. Null is a stratum of its own; repeated
    rows are separate candidates.
    """
    data_cols = silver_sales.columns
    keys = ["_snull", "_skey"]
    copies = silver_sales.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).drop("_copies")
    keyed = numbered.select(
        "*",
        F.col(stratum).isNull().alias("_snull"),
        F.coalesce(F.col(stratum), F.lit("")).alias("_skey"),
        _uniform(seed, [*data_cols, "_copy"]).alias("_u"),
    )
    m = F.col("stratum_rows")
    k = F.least(m, F.greatest(F.lit(minimum), F.ceil(F.lit(fraction) * m)))
    sizes = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("stratum_rows")).select(
        *keys, "stratum_rows", k.alias("_k")
    )
    sizes = sizes.withColumn(
        "_p", F.least(F.lit(1.0), (F.col("_k") + F.lit(4) * F.sqrt("_k") + F.lit(10)) / F.col("stratum_rows"))
    )
    with_size = keyed.join(F.broadcast(sizes), keys)
    cand = with_size.where(F.col("_u") < F.col("_p"))
    got = cand.groupBy(*keys).agg(F.count(F.lit(1)).alias("_got"))
    short = sizes.join(got, keys, "left").where(F.coalesce(F.col("_got"), F.lit(0)) < F.col("_k")).select(*keys)
    short = F.broadcast(short)
    pool = cand.join(short, keys, "left_anti").unionByName(with_size.join(short, keys, "left_semi"))
    ranked = weight_before(pool, keys, ["_u"])
    return ranked.where(F.col("_before") < F.col("_k")).select(*data_cols, "stratum_rows")



# DuckDB statement for the heavy hitters: the job reports exact counts.
HEAVY_HITTER_PRODUCTS_BODY_SQL = """
SELECT product_id, count(*) AS approx_lines FROM silver_sales GROUP BY 1
HAVING count(*) >= 0.001 * (SELECT count(*) FROM silver_sales)
"""
