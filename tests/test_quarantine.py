"""Rows with bad values go to the quarantine with every reason; all others become Silver sales."""

import compare
from tillflow.operators import quarantine
from tillflow.operators.silver import clean_sales, silver_from_raw
from tillflow.settings import prepare_session
from tillflow.sources.history import current_versions
from tillflow.sources.tables import read_raw

SCHEMA = (
    "sale_id string, sale_date string, branch_id string, product_id string, customer_id string, quantity string, "
    "unit_price string, sales_amount string, payment_method string, source_file string, batch_id long"
)
GOOD = {"sale_id": "s", "sale_date": "2025-03-01", "product_id": "p", "customer_id": "c", "quantity": "1", "sales_amount": "2.50"}


def _rows(spark, changes):
    prepare_session(spark)
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    return spark.createDataFrame([tuple((GOOD | {"batch_id": i} | c).get(name) for name in columns) for i, c in enumerate(changes)], SCHEMA)


def test_every_reason_is_listed_in_order(spark):
    # Values made up for the test.
    bad = [
        ({"sale_id": "NA", "sales_amount": "12,50"}, ["missing_sale_id", "unreadable_sales_amount"]),
        ({"sale_date": "31/12/2025"}, ["unreadable_sale_date"]),
        ({"sale_date": "12:30"}, ["unreadable_sale_date"]),
        ({"sale_date": "2025-02-30"}, ["unreadable_sale_date"]),
        ({"quantity": "two", "unit_price": "1d", "customer_id": None}, ["missing_customer_id", "unreadable_quantity", "unreadable_unit_price"]),
        ({"quantity": "1e30"}, ["unreadable_quantity"]),
        ({"sales_amount": "null", "product_id": ""}, ["missing_product_id", "missing_sales_amount"]),
        ({"sales_amount": "."}, ["unreadable_sales_amount"]),
    ]
    landed = _rows(spark, [change for change, _ in bad])
    silver, rest = quarantine.split_sales(landed)
    assert silver.count() == 0
    found = {r.batch_id: r for r in rest.collect()}
    assert [found[i].reasons for i in range(len(bad))] == [reasons for _, reasons in bad]
    assert found[0].sale_id == "NA" and found[1].sale_date == "31/12/2025"


def test_readable_values_pass(spark):
    good = [
        {"sale_date": d} for d in ("2025-03-01T10:00:00Z", "2025-03-01 10:00:00.123+02:00", " 2025-03-01 ", "2025-03-01T10:00", None, "NaN")
    ] + [{"sales_amount": a} for a in (" 1.5 ", "-2", "+.5", "1e3", "7.")] + [{"quantity": "2.9"}, {"quantity": None}, {"unit_price": "n/a"}]
    landed = _rows(spark, good)
    silver, rest = quarantine.split_sales(landed)
    assert rest.count() == 0
    assert compare.rows_of_spark(silver) == compare.rows_of_spark(clean_sales(landed))


def test_both_tables_hold_all_rows(spark, small, scratch):
    prepare_session(spark)
    raw = read_raw(spark, small, "sales")
    current = current_versions(raw)
    silver, rest = quarantine.store_split_sales(current, f"{scratch}/split")
    assert silver.count() + rest.count() == current.count()
    assert compare.rows_of_spark(silver) == compare.rows_of_spark(silver_from_raw(raw, "sales"))
