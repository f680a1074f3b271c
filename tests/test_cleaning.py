"""Silver cleaning and Gold tables on small hand-made rows with awkward values."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillflow.functions import strip, title_case, to_instant
from tillflow.operators import gold, silver
from tillflow.settings import prepare_session

SALES_COLS = ["sale_id", "sale_date", "branch_id", "product_id", "customer_id", "quantity",
              "unit_price", "sales_amount", "payment_method"]

# Made-up sales lines: repeated ids, offsets, truncation, null tokens and missing keys.
SALES_ROWS = [
    ("x1", "2024-05-01T10:00:00+00:00", "north", "k1", "u1", "2", "5.00", "10.00", " Card "),
    ("x1", "2024-05-01T11:00:00+00:00", "north", "k2", "u1", "1", "7.50", "7.50", "CASH"),
    ("x2", "2024-05-01T23:30:00-02:00", "north", "k1", "u2", "2.9", "5.00", "14.50", "card"),
    ("x3", "2024-05-01T12:00:00+00:00", "south", "k1", "u2", None, "5.00", "5.00", None),
    ("x4", "2024-05-01T12:00:00+00:00", None, "k1", "u2", "1", "3.00", "3.00", "card"),
    ("x5", None, "south", "k1", "u2", "1", None, "4.00", "card"),
    ("x6", "2024-05-01T13:00:00+00:00", "south", "k2", "u1", "1", None, "-2.00", "card"),
    ("x7", "2024-05-01T13:00:00+00:00", "south", "k2", "NA", "1", "9.00", "9.00", "card"),
    ("x8", "2024-05-01T13:00:00+00:00", "south", None, "u1", "1", "9.00", "9.00", "card"),
    ("x9", "2024-05-01T13:00:00+00:00", "south", "k2", "u1", "1", "9.00", None, "card"),
    (None, "2024-05-01T13:00:00+00:00", "south", "k2", "u1", "1", "9.00", "9.00", "card"),
]


@pytest.fixture
def bronze_sales(spark):
    prepare_session(spark)
    df = spark.createDataFrame(SALES_ROWS, ", ".join(f"{c} string" for c in SALES_COLS))
    return df.withColumn("source_file", F.lit("s.csv")).withColumn("batch_id", F.lit(1).cast("long"))


def test_silver_sales_drops_rows_missing_required_fields(bronze_sales):
    out = silver.clean_sales(bronze_sales)
    assert sorted(r.sale_id for r in out.collect()) == ["x1", "x1", "x2", "x3", "x4", "x5", "x6"]
    row = {r.sale_id: r for r in out.collect()}
    assert row["x2"].quantity == 2
    assert row["x3"].quantity == 0
    assert row["x1"].payment_method in ("card", "cash")
    assert row["x3"].payment_method is None


def test_daily_sales_on_edge_rows(bronze_sales):
    out = gold.daily_sales(silver.clean_sales(bronze_sales))
    got = {(r.sale_day.isoformat(), r.branch_id): (r.total_sales_amount, r.total_units_sold, r.transaction_count)
           for r in out.collect()}
    assert got == {
        ("2024-05-01", "north"): (17.5, 3, 1),
        ("2024-05-01", "south"): (3.0, 1, 2),
        ("2024-05-02", "north"): (14.5, 2, 1),
    }


def test_unparseable_value_fails_even_in_a_dropped_row(spark):
    prepare_session(spark)
    rows = [("y1", "junk", "b", "k1", None, "1", "1.00", "1.00", "card")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SALES_COLS))
    with pytest.raises(Exception):
        silver.clean_sales(df).collect()


@pytest.mark.parametrize("text", ["12:30", "T12:30:00", " 9:05Z"])
def test_time_without_a_day_fails(spark, text):
    prepare_session(spark)
    rows = spark.createDataFrame([(text,)], "t string").select(to_instant(F.col("t")))
    with pytest.raises(Exception, match="no day in"):
        rows.collect()


def test_products_title_case_and_strip(spark):
    prepare_session(spark)
    rows = [
        ("k1", " Plain top ", " t-SHIRTS ", "5", "EUR", "north", "2024-05-01T00:00:00"),
        ("k2", "Wool hat", "men's wear", "7.5", "EUR", "north", "2024-05-01T00:00:00"),
        (None, "No code", "4k tv", None, "EUR", "south", None),
        ("k3", "　", "\t", "1", "EUR", "south", None),
    ]
    cols = "product_id string, product_name string, category string, unit_price string, currency string, branch_id string, last_updated string"
    out = silver.clean_products(spark.createDataFrame(rows, cols)).collect()
    assert [r.category for r in out] == ["T-Shirts", "Men'S Wear", "4K Tv", ""]
    assert out[0].product_name == "Plain top"
    assert out[3].product_name == ""


def test_customers_keep_phone_and_unstripped_tier(spark):
    prepare_session(spark)
    # Made-up customer records.
    rows = [
        ("u1", "Sam", "Reed", " Sam.Reed@Example.ORG ", "+15550100", " gOLD", "north", "2024-01-02T03:04:05"),
        ("u2", "Ira", "Lund", "N/A", "0015550101", "silver-plus", "south", None),
    ]
    cols = ", ".join(f"{c} string" for c in
                     ["customer_id", "first_name", "last_name", "email", "phone", "loyalty_tier", "branch_id", "created_at"])
    out = silver.clean_customers(spark.createDataFrame(rows, cols)).collect()
    assert [r.email for r in out] == ["sam.reed@example.org", None]
    assert [r.loyalty_tier for r in out] == [" Gold", "Silver-Plus"]
    assert [r.phone for r in out] == ["+15550100", "0015550101"]
    assert out[0].created_at == dt.datetime(2024, 1, 2, 3, 4, 5)


def test_inventory_snapshot_matches_null_keys_and_duplicates(spark):
    prepare_session(spark)
    inv = [
        ("n1", "north", "k1", "10", "10", "in_stock", "2024-05-01T06:00:00"),
        ("n2", "north", "k2", "11", "10", " LOW_STOCK ", "2024-05-01T06:00:00"),
        ("n3", "south", "k9", None, None, None, "2024-05-01T06:00:00"),
        ("n4", "south", None, "3", None, "in_stock", "2024-05-01T06:00:00"),
    ]
    prod = [
        ("k1", " Plain top ", " t-SHIRTS ", "5", "EUR", "north", "2024-05-01T00:00:00"),
        ("k2", "Wool hat", "men's wear", "7.5", "EUR", "north", "2024-05-01T00:00:00"),
        ("k2", "Wool hat", "men's wear", "8", "EUR", "south", "2024-05-01T00:00:00"),
        (None, "No code", "4k tv", None, "EUR", "south", None),
    ]
    icols = ", ".join(f"{c} string" for c in ["inventory_id", "branch_id", "product_id", "on_hand_quantity",
                                              "reorder_level", "stock_status", "updated_at"])
    pcols = ", ".join(f"{c} string" for c in ["product_id", "product_name", "category", "unit_price", "currency",
                                              "branch_id", "last_updated"])
    lineage = [F.lit("f.csv").alias("source_file"), F.lit(1).cast("long").alias("batch_id")]
    i = silver.clean_inventory(spark.createDataFrame(inv, icols).select("*", *lineage))
    p = silver.clean_products(spark.createDataFrame(prod, pcols).select("*", *lineage))
    out = gold.inventory_snapshot(i, p).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r.inventory_id, []).append(r)
    assert {k: len(v) for k, v in by_id.items()} == {"n1": 1, "n2": 2, "n3": 1, "n4": 1}
    assert by_id["n1"][0].inventory_health == "reorder_required"
    assert by_id["n2"][0].inventory_health == "healthy"
    assert by_id["n3"][0].product_name is None and by_id["n3"][0].inventory_health == "reorder_required"
    assert by_id["n4"][0].product_name == "No code"


TEXT = st.text(alphabet=st.sampled_from(list("aAbZ é-'4 \t 　 \x1ckß_.")), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_strip_and_title_equal_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(
        strip(F.col("v")).alias("s"),
        title_case(F.col("v")).alias("t"),
        strip(strip(F.col("v"))).alias("ss"),
        title_case(title_case(F.col("v"))).alias("tt"),
    ).collect()
    assert [r.s for r in out] == [v.strip() for v in values]
    assert all(r.ss == r.s and r.tt == r.t for r in out)
    expected = [v.title() for v in values]
    got = [r.t for r in out]
    for v, g, e in zip(values, got, expected):
        if "ß" not in v:
            assert g == e, (v, g, e)
