"""Cleaning that goes on past bad values: good sales to Silver, all others aside with reasons.

``silver.clean_sales`` stops a run at the first value that it can't read. Here every field
of a landed row is judged first, with tests that return false instead of failing, and the row
goes to one of two tables. Nothing is lost: both tables together hold every input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import null_tokens_to_null
from tillflow.operators.silver import REQUIRED_SALES_COLUMNS, clean_sales
from tillflow.plans.concurrent import run_all
from tillflow.schemas import DATA_COLUMNS

# ISO-8601 in the extended form: a day, or a day and a time with or without its zone.
ISO_INSTANT = (
    r"\A\s*\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\s?(Z|[+-]\d{2}(:?\d{2})?)?)?\s*\z"
)
DECIMAL_NUMBER = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
NUMBERS = ("quantity", "unit_price", "sales_amount")
# The first whole number beyond the range of a stored quantity.
QUANTITY_LIMIT = 2.0**63


def _readable(column: str, value: Column) -> Column:
    if column == "sale_date":
        return value.rlike(ISO_INSTANT) & value.try_cast("timestamp").isNotNull()
    number = value.rlike(DECIMAL_NUMBER)
    if column == "quantity":
        return number & (F.abs(value.try_cast("double")) < QUANTITY_LIMIT)
    return number


def sales_faults() -> Column:
    """Every reason why a landed sales row can't be cleaned, in code-point order.

    ``missing_<column>`` where a required value is null or a missing-value marker,
    ``unreadable_<column>`` where a date or number can't be read. A good row has none.
    """
    reasons = []
    for column in DATA_COLUMNS["sales"]:
        value = null_tokens_to_null(F.col(column))
        if column in REQUIRED_SALES_COLUMNS:
            reasons.append(F.when(value.isNull(), F.lit(f"missing_{column}")))
        if column in ("sale_date", *NUMBERS):
            reasons.append(F.when(value.isNotNull() & ~_readable(column, value), F.lit(f"unreadable_{column}")))
    return F.array_sort(F.array_compact(F.array(*reasons)))


def split_sales(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Silver sales of the good rows of ``landed``, and the other rows as landed with ``reasons``."""
    judged = landed.withColumn("reasons", sales_faults())
    good = judged.where(F.size("reasons") == 0).drop("reasons", "landed_at")
    lineage = [c for c in ("source_file", "batch_id") if c in landed.columns]
    bad = judged.where(F.size("reasons") > 0).select(*DATA_COLUMNS["sales"], *lineage, "reasons")
    return clean_sales(good), bad


def store_split_sales(landed: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write both tables of ``split_sales`` to ``<folder>/silver_sales`` and
    ``<folder>/sales_quarantine`` as concurrent jobs; return them as stored."""
    tables = dict(zip(("silver_sales", "sales_quarantine"), split_sales(landed)))
    run_all({
        name: lambda table=table, name=name: table.write.mode("errorifexists").parquet(f"{folder}/{name}")
        for name, table in tables.items()
    })
    read = landed.sparkSession.read.parquet
    return read(f"{folder}/silver_sales"), read(f"{folder}/sales_quarantine")
