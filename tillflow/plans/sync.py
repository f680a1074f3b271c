"""The scheduled warehouse sync and the validation checks that follow it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators import quality, silver
from tillflow.operators.warehouse import Warehouse
from tillflow.plans.concurrent import run_all

FULL_REFRESH_TABLES = ("products", "customers", "inventory")


def sales_loads(raw_sales: DataFrame) -> DataFrame:
    """Every landed sales row, all file versions, cleaned as for Silver.

    Each landing batch is one load; its batch_id orders the loads.
    """
    return silver.clean_sales(raw_sales.drop("landed_at"))


def validation_pack(wh_sales: DataFrame, raw_sales: DataFrame, expected_count: int | None = None) -> dict:
    """The four checks run after every load, as named result sets."""
    return {
        "count_reconciliation": quality.count_reconciliation(wh_sales, raw_sales, expected_count),
        "warehouse_null_check": quality.warehouse_null_check(wh_sales),
        "range_violations": quality.range_violations(wh_sales),
        "warehouse_daily_check": quality.warehouse_daily_check(wh_sales),
    }


def validation_rows(checks: Mapping[str, DataFrame]) -> DataFrame:
    """All result sets in one table: check name and each result row as JSON."""
    out = None
    for name, df in checks.items():
        part = df.select(F.lit(name).alias("check"), F.to_json(F.struct(*df.columns)).alias("result"))
        out = part if out is None else out.unionByName(part)
    return out


def warehouse_sync(
    raw: Mapping[str, DataFrame],
    existing_sales: DataFrame | None,
    warehouse: Warehouse,
    validation_folder: str | None = None,
) -> DataFrame:
    """Clean, conform and load all four tables in one atomic load, then validate.

    products, customers and inventory are replaced by their current Silver
    rows; sales are merged with append-dedup into the warehouse's current
    sales table, or into ``existing_sales`` when the warehouse has none yet.
    The four validation checks run on the new sales table before the load
    commits, and their results are written under ``validation_folder``, if one
    is given: if a table or a check fails, the earlier tables stay current.
    The four tables are written side by side.
    Returns one row per table: table_name, load_mode and row_count.
    """
    with warehouse.load() as load:
        tables = {d: partial(load.full_refresh, d, silver.silver_from_raw(raw[d], d)) for d in FULL_REFRESH_TABLES}
        tables["sales"] = partial(load.append_dedup, "sales", sales_loads(raw["sales"]), initial=existing_sales)
        sales = run_all(tables)["sales"]
        if validation_folder:
            checks = validation_pack(sales, raw["sales"])
            validation_rows(checks).write.mode("errorifexists").parquet(validation_folder)
    return warehouse.spark.read.parquet(f"{load.path}/manifest")


# DuckDB statement stating the sync's table row counts over the Silver tables
# (``silver.SILVER_CTES_SQL``) and the append-dedup result (``merged``).
WAREHOUSE_SYNC_BODY_SQL = """
SELECT 'products' AS table_name, 'overwrite' AS load_mode, count(*) AS row_count FROM silver_products
UNION ALL SELECT 'customers', 'overwrite', count(*) FROM silver_customers
UNION ALL SELECT 'inventory', 'overwrite', count(*) FROM silver_inventory
UNION ALL SELECT 'sales', 'append_dedup', count(*) FROM merged
"""
