"""The revisions of daily sales give back daily sales as of any batch."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import compare
from tillflow.operators import gold, revisions
from tillflow.operators.silver import clean_sales
from tillflow.settings import prepare_session
from tillflow.sources.history import as_of
from tillflow.sources.tables import read_raw

SCHEMA = (
    "sale_id string, sale_date string, branch_id string, product_id string, customer_id string, quantity string, "
    "unit_price string, sales_amount string, payment_method string, source_file string, batch_id long, landed_at timestamp"
)


def _sale(sale_id, amount, file, batch, branch="n", quantity="1"):
    return (sale_id, "2025-01-05", branch, "p", "c", quantity, "1", amount, "card", file, batch, None)


def test_added_corrected_and_vanished_days(spark):
    prepare_session(spark)
    # Landings made up for the test: a file is corrected twice, and its last version has no valid row.
    rows = [
        _sale("a", "1.00", "f1", 1), _sale("a", "1.00", "f2", 2), _sale("a", "1.00", "f1", 3), _sale("b", "2.00", "f1", 3),
        _sale("b", "5.00", "g", 3, "s"), _sale("b", None, "g", 6, "s"), _sale("a", "1.00", "f1", 7), _sale("b", "2.00", "f1", 7),
    ]
    got = revisions.daily_sales_revisions(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.branch_id, r.batch_id, *list(r)[3:]) for r in got if r.branch_id == "n") == [
        ("n", 1, 1.0, 1, 1), ("n", 2, 2.0, 2, 1), ("n", 3, 4.0, 3, 2),
    ]
    assert sorted(tuple(r)[2:] for r in got if r.branch_id == "s") == [(3, 5.0, 1, 1), (6, None, None, None)]


@pytest.mark.parametrize("batch", [150, 400, 10_000])
def test_last_revision_is_daily_sales_as_of_a_batch(spark, data_root, batch):
    prepare_session(spark)
    raw = read_raw(spark, f"{data_root}/sf0.001", "sales")
    newest = F.row_number().over(Window.partitionBy("sale_day", "branch_id").orderBy(F.desc("batch_id")))
    found = revisions.daily_sales_revisions(raw).where(F.col("batch_id") <= batch).withColumn("n", newest)
    last = found.where("n = 1 AND transaction_count IS NOT NULL").drop("n", "batch_id")
    want = gold.daily_sales(clean_sales(as_of(raw, batch).drop("landed_at")))
    assert compare.rows_of_spark(last) == compare.rows_of_spark(want)
