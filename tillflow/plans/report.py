"""The quality report written as a run-stamped JSON document."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import quality
from tillflow.plans.medallion import newest_run, read_run
from tillflow.schemas import DATASETS


def report_name(generated_at: dt.datetime) -> str:
    return "quality_report_" + generated_at.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def write_quality_report(report: DataFrame, folder: str, generated_at: dt.datetime) -> str:
    """Write the report as JSON under a new run-stamped name; earlier reports stay.

    Null metrics are written as JSON null rather than dropped. Returns the
    report's path. A name already taken fails rather than overwriting.
    """
    path = f"{folder.rstrip('/')}/{report_name(generated_at)}"
    report.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def read_quality_report(spark, path: str, schema) -> DataFrame:
    """A written report read back, with its name and its metrics flattened."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    doc = spark.read.schema(schema).json(path)
    return quality.flat_report(doc).select(F.lit(name).alias("report_name"), "*")


def stored_report(spark: SparkSession, root: str) -> DataFrame:
    """The report's metrics over the tables of the newest complete run under ``root``."""
    tables = read_run(spark, newest_run(spark, root))
    now = dt.datetime.now(dt.timezone.utc)
    return quality.flat_report(quality.quality_report(tables, tables["daily_sales"], now, warehouse_target="warehouse"))


# The report's metrics as a DuckDB statement over the Silver tables.
STORED_REPORT_BODY_SQL = """
SELECT s.*, (SELECT count(*) FROM silver_customers) AS customers_row_count,
       (SELECT count(*) FROM silver_products) AS products_row_count,
       (SELECT count(*) FROM silver_inventory) AS inventory_row_count,
       (SELECT count(*) FROM silver_inventory WHERE stock_status = 'low_stock') AS inventory_low_stock_records, g.*
FROM (SELECT count(*) AS sales_row_count, count(*) - count(product_id) AS sales_null_product_id,
             count(*) - count(customer_id) AS sales_null_customer_id,
             count(*) - count(sales_amount) AS sales_null_sales_amount,
             min(sales_amount) AS sales_min_amount, max(sales_amount) AS sales_max_amount FROM silver_sales) s,
     (SELECT count(DISTINCT (CAST(sale_date AS DATE), branch_id)) AS gold_daily_sales_rows,
             CAST(coalesce(sum(CAST(sales_amount AS DECIMAL(18,4))), 0) AS DOUBLE) AS gold_daily_sales_total
      FROM silver_sales WHERE sale_date IS NOT NULL AND branch_id IS NOT NULL) g
"""


def reports_by_batch_sql(silver_ctes: str, batches: tuple[int | None, ...] = (400, None)) -> str:
    """DuckDB statement of one report per entry of ``batches``, over the rows landed up to it."""
    runs = []
    for run, batch in enumerate(batches, 1):
        until = "true" if batch is None else f"batch_id <= {batch}"
        seen = ", ".join(f"seen_{d} AS (SELECT * FROM raw_{d} WHERE {until})" for d in DATASETS)
        ctes = silver_ctes.removeprefix("WITH ").replace("raw_", "seen_")
        runs.append(f"SELECT {run} AS run, * FROM (WITH {seen}, {ctes} {STORED_REPORT_BODY_SQL})")
    return " UNION ALL ".join(runs)
