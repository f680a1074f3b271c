"""Take back faulty sales landings without touching the raw history.

Landed rows are never changed. The tables built from them follow a range of withdrawn
batches: every file falls back to its newest version outside the range, and a file without
one disappears. Building again without a range restores the withdrawn batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import gold, silver, warehouse
from tillflow.plans.concurrent import run_all
from tillflow.plans.medallion import new_run, newest_run
from tillflow.plans.sync import sales_loads
from tillflow.sources.sinks import publish

FIGURES = {"total_sales_amount": "amount", "total_units_sold": "units", "transaction_count": "transactions"}
# Withdrawn sales whose identifiers are sent to every task, some 100 bytes each; more are joined by a shuffle.
SENT_SALES = 3_000_000
TABLES = ("silver_sales", "daily_sales", "warehouse_sales")


def without_batches(raw: DataFrame, first: int, last: int) -> DataFrame:
    """``raw`` as if batches ``first`` to ``last``, both included, had never landed."""
    return raw.where(~F.coalesce(F.col("batch_id").between(first, last), F.lit(False)))


def build_sales_tables(
    raw: DataFrame, existing: DataFrame, root: str, withdrawn: tuple[int, int] | None = None, whole: str | None = None
) -> None:
    """Write Silver sales, daily sales and warehouse sales of one run under ``root``.

    ``existing`` is the warehouse table from before the first landing. The range of
    ``withdrawn`` batches is written last, with the run's manifest: readers see the
    earlier run until all three tables are complete. ``whole`` names a run over the same
    ``raw`` and ``existing`` without a withdrawal: warehouse sales that it took from other
    batches are then copied, and only the rest is merged again.
    """
    spark, run = raw.sparkSession, new_run(root)
    seen = without_batches(raw, *withdrawn) if withdrawn else raw

    def sales_and_days() -> None:
        cleaned = publish(silver.silver_from_raw(seen, "sales"), f"{run}/silver_sales")
        publish(gold.daily_sales(cleaned), f"{run}/daily_sales")

    if withdrawn and whole:
        merged = _merged_without(spark.read.parquet(f"{whole}/warehouse_sales"), seen, existing, *withdrawn)
    else:
        merged = _merged(seen, existing)
    run_all({"sales": sales_and_days, "warehouse": lambda: publish(merged, f"{run}/warehouse_sales")})
    manifest = spark.createDataFrame([withdrawn or (None, None)], "first_withdrawn long, last_withdrawn long")
    publish(manifest, f"{run}/manifest")


def _merged(raw: DataFrame, existing: DataFrame, sale_ids: DataFrame | None = None) -> DataFrame:
    """Warehouse sales with the batch_id of each row (null for existing ones), of all or of the given ``sale_ids``."""
    old, loads = existing.drop("loaded_at"), sales_loads(raw)
    if sale_ids is not None:
        old, loads = (rows.join(sale_ids, warehouse.SALES_KEY, "left_semi").select(*rows.columns) for rows in (old, loads))
    merged = warehouse.append_dedup(old, loads, keep_load=True)
    return merged.select(*warehouse.conformed_columns(merged, "sales", "float"), "batch_id")


def _merged_without(whole: DataFrame, seen: DataFrame, existing: DataFrame, first: int, last: int) -> DataFrame:
    """``whole`` warehouse sales without some batches.

    A row from another batch won against all others of its sale and still does. Only sales
    whose row came from the withdrawn batches are looked for in what is left.
    """
    kept = without_batches(whole, first, last)
    lost = whole.where(F.col("batch_id").between(first, last)).select(warehouse.SALES_KEY)
    if lost.count() <= SENT_SALES:
        lost = F.broadcast(lost)
    return kept.unionByName(_merged(seen, existing, lost))


def read_sales_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three tables of the newest complete run under ``root``."""
    run = newest_run(spark, root)
    return {name: spark.read.parquet(f"{run}/{name}") for name in TABLES} | {
        "warehouse_sales": spark.read.parquet(f"{run}/warehouse_sales").drop("batch_id")
    }


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Branch-days whose daily sales differ, appear or vanish, with the figures of both sides.

    Both are daily sales tables, so each branch-day meets one row at most. A side that lacks
    the branch-day has nulls.
    """

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*gold.DAILY_KEYS, *[F.col(c).alias(f"{short}_{name}") for c, short in FIGURES.items()])

    def same(short: str) -> Column:
        return F.col(f"{short}_before").eqNullSafe(F.col(f"{short}_after"))

    both = side(before, "before").join(side(after, "after"), list(gold.DAILY_KEYS), "full")
    amount, units, transactions = (same(short) for short in FIGURES.values())
    figures = [f"{short}_{name}" for short in FIGURES.values() for name in ("before", "after")]
    return both.where(~(amount & units & transactions)).select(*gold.DAILY_KEYS, *figures)


def changed_days_sql(first: int = 394, last: int = 400) -> str:
    """DuckDB statement of the branch-days that a withdrawal changes."""
    kept = silver.SILVER_SALES_SQL.replace("raw_sales", "kept_sales")
    figures = ", ".join(f"o.{c} AS {short}_before, n.{c} AS {short}_after" for c, short in FIGURES.items())
    differs = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in FIGURES)
    return f"""
WITH kept_sales AS (SELECT * FROM raw_sales WHERE batch_id NOT BETWEEN {first} AND {last}),
o AS (WITH silver_sales AS ({silver.SILVER_SALES_SQL}) {gold.DAILY_SALES_BODY_SQL}),
n AS (WITH silver_sales AS ({kept}) {gold.DAILY_SALES_BODY_SQL})
SELECT sale_day, branch_id, {figures} FROM o FULL JOIN n USING (sale_day, branch_id) WHERE {differs}
"""
