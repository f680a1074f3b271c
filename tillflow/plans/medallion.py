"""The whole transform run: Bronze, Silver and Gold tables in one published run.

Each layer is written and read back before the next is built, so every
extract is parsed once and each stage starts from storage. The run's
manifest (table row counts) is written last; a run without a manifest was not
completed, and readers take the newest completed run. A value that fails to
parse therefore leaves no published Silver or Gold table, and running again
supersedes the earlier run's tables. The independent writes of one layer run
as concurrent jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import gold, silver
from tillflow.plans.concurrent import run_all
from tillflow.schemas import DATA_COLUMNS, DATASETS
from tillflow.sources.history import current_versions
from tillflow.sources.storage import child_folders, is_committed

GOLD_TABLES = ("daily_sales", "inventory_snapshot")


def bronze_table(raw: DataFrame, dataset: str) -> DataFrame:
    """Current file versions as landed text; only missing-value markers become null."""
    current = current_versions(raw)
    return silver.map_null_tokens(current, dataset).select(
        *DATA_COLUMNS[dataset], "source_file", "batch_id"
    )


def as_fields(bronze: DataFrame, dataset: str) -> DataFrame:
    """A Bronze table as (dataset, source_file, batch_id, fields map)."""
    pairs = []
    for c in DATA_COLUMNS[dataset]:
        pairs += [F.lit(c), F.col(c)]
    return bronze.select(
        F.lit(dataset).alias("dataset"), "source_file", "batch_id", F.create_map(*pairs).alias("fields")
    )


def _writer(df: DataFrame, path: str):
    def write() -> str:
        df.write.mode("errorifexists").parquet(path)
        return path

    return write


def write_bronze(raw: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write one Bronze table per dataset under ``folder``; return them as stored.

    The four writes run as concurrent jobs.
    """
    spark = next(iter(raw.values())).sparkSession
    paths = run_all({d: _writer(bronze_table(raw[d], d), f"{folder}/bronze/{d}") for d in DATASETS})
    return {d: spark.read.parquet(paths[d]) for d in DATASETS}


def bronze_snapshot(raw: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write the four Bronze tables and return them as one (map of fields)."""
    tables = write_bronze(raw, folder)
    result = None
    for d in DATASETS:
        part = as_fields(tables[d], d)
        result = part if result is None else result.unionByName(part)
    return result


def new_run(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def medallion_build(spark: SparkSession, raw: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Build the ten tables of one run under ``root`` and return its manifest.

    Manifest rows: layer ('bronze', 'silver', 'gold'), table_name and the
    number of rows the written table holds.
    """
    run = new_run(root)
    bronze = write_bronze(raw, run)
    written: list[tuple[str, str, str]] = [("bronze", d, f"{run}/bronze/{d}") for d in DATASETS]
    # Bronze holds each file's newest batch; a stock count also needs the file's earlier pieces.
    cleaned = {d: silver.CLEANERS[d](bronze[d]) for d in DATASETS if d != "inventory"}
    cleaned["inventory"] = silver.silver_from_raw(raw["inventory"], "inventory")
    silver_paths = run_all({d: _writer(cleaned[d], f"{run}/silver/{d}") for d in DATASETS})
    silvers = {d: spark.read.parquet(silver_paths[d]) for d in DATASETS}
    written += [("silver", d, silver_paths[d]) for d in DATASETS]
    golds = {
        "daily_sales": gold.daily_sales(silvers["sales"]),
        "inventory_snapshot": gold.inventory_snapshot(silvers["inventory"], silvers["products"]),
    }
    gold_paths = run_all({name: _writer(df, f"{run}/gold/{name}") for name, df in golds.items()})
    written += [("gold", name, gold_paths[name]) for name in golds]
    manifest = None
    for layer, name, path in written:
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        manifest = part if manifest is None else manifest.unionByName(part)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{run}/manifest")
    return spark.read.parquet(f"{run}/manifest")


def find_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete run under ``root``, if any; unfinished runs are passed over."""
    runs = [f for f in child_folders(spark, root) if f.rsplit("/", 1)[-1].startswith("run-")]
    return next((run for run in reversed(runs) if is_committed(spark, f"{run}/manifest")), None)


def newest_run(spark: SparkSession, root: str) -> str:
    """Folder of the newest complete run under ``root``."""
    run = find_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no complete run under {root}")
    return run


def read_run(spark: SparkSession, run: str) -> dict[str, DataFrame]:
    """The Silver tables of a run by dataset, and its Gold tables by name."""
    silvers = {d: spark.read.parquet(f"{run}/silver/{d}") for d in DATASETS}
    return silvers | {name: spark.read.parquet(f"{run}/gold/{name}") for name in GOLD_TABLES}


# DuckDB statements stating the Bronze snapshot and the run's row counts, used
# as independent checks. ``MEDALLION_BUILD_BODY_SQL`` reads the Silver tables
# (``silver.SILVER_CTES_SQL``).
def bronze_snapshot_sql() -> str:
    parts = []
    for d in DATASETS:
        cols = DATA_COLUMNS[d]
        keys = ", ".join(f"'{c}'" for c in cols)
        vals = ", ".join(silver.sql_null(c) for c in cols)
        parts.append(
            f"SELECT '{d}' AS dataset, source_file, batch_id, MAP([{keys}], [{vals}]) AS fields "
            f"FROM {silver.sql_current('raw_' + d)}"
        )
    return "\nUNION ALL\n".join(parts)


MEDALLION_BUILD_BODY_SQL = """
SELECT 'bronze' AS layer, 'sales' AS table_name, count(*) AS row_count FROM {current_sales}
UNION ALL SELECT 'bronze', 'products', count(*) FROM {current_products}
UNION ALL SELECT 'bronze', 'customers', count(*) FROM {current_customers}
UNION ALL SELECT 'bronze', 'inventory', count(*) FROM {current_inventory}
UNION ALL SELECT 'silver', 'sales', count(*) FROM silver_sales
UNION ALL SELECT 'silver', 'products', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'customers', count(*) FROM silver_customers
UNION ALL SELECT 'silver', 'inventory', count(*) FROM silver_inventory
UNION ALL SELECT 'gold', 'daily_sales', count(*) FROM (
  SELECT DISTINCT CAST(sale_date AS DATE), branch_id FROM silver_sales
  WHERE sale_date IS NOT NULL AND branch_id IS NOT NULL)
UNION ALL SELECT 'gold', 'inventory_snapshot', count(*)
  FROM silver_inventory i LEFT JOIN silver_products p ON i.product_id IS NOT DISTINCT FROM p.product_id
"""


def medallion_build_body_sql() -> str:
    out = MEDALLION_BUILD_BODY_SQL
    for d in DATASETS:
        out = out.replace("{current_" + d + "}", silver.sql_current("raw_" + d))
    return out
