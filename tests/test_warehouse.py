"""Warehouse loads: conforming, append-dedup precedence and atomic publishing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillflow.operators import warehouse
from tillflow.settings import prepare_session

SCHEMA = ("sale_id string, sale_date timestamp, branch_id string, product_id string, customer_id string, "
          "quantity bigint, unit_price double, sales_amount double, payment_method string, "
          "source_file string, batch_id bigint")


def _rows(spark, rows):
    prepare_session(spark)
    return spark.createDataFrame(rows, SCHEMA)


def _t(h):
    return dt.datetime(2024, 5, 1, h)


LOADS = [
    ("a", _t(10), "n", "k1", "u1", 1, 5.0, 5.0, "card", "s_1.csv", 1),
    ("a", _t(11), "n", "k1", "u1", 1, 5.0, 6.0, "card", "s_1.csv", 2),
    ("b", _t(10), "n", "k2", "u2", 2, 1.0, 2.0, "cash", "s_2.csv", 1),
    ("b", _t(12), "n", "k2", "u2", 2, 1.0, 9.0, "cash", "s_1.csv", 1),
    ("c", _t(9), "s", "k3", None, 1, 1.0, 1.0, None, "s_3.csv", 3),
]


def test_append_dedup_precedence_and_replay(spark):
    loads = _rows(spark, LOADS)
    conformed = loads.select(*warehouse.conformed_columns(loads, "sales"), "batch_id")
    existing = spark.createDataFrame(
        [("c", dt.datetime(2024, 1, 1), "s", "k3", "u9", 5, 1.0, 50.0, "card", "old.csv")],
        conformed.drop("batch_id").schema,
    )
    out = {r.sale_id: r for r in warehouse.append_dedup(existing, conformed).collect()}
    assert out["a"].sales_amount == 6.0
    assert out["b"].source_file == "s_2.csv"
    assert out["c"].sales_amount == 1.0
    once = warehouse.append_dedup(existing, conformed)
    replay = warehouse.append_dedup(once, conformed.where(F.col("batch_id") == 3))
    assert sorted(once.collect()) == sorted(replay.collect())
    step = existing
    for b in (1, 2, 3):
        step = warehouse.append_dedup(step, conformed.where(F.col("batch_id") == b))
    assert sorted(step.collect()) == sorted(once.collect())


def test_conform_binds_by_name_and_rejects_missing(spark):
    loads = _rows(spark, LOADS)
    drifted = loads.withColumn("loyalty_points", F.lit(1))
    drifted = drifted.select(*reversed(drifted.columns))
    a = warehouse.conform(drifted, "sales").collect()
    b = warehouse.conform(loads, "sales").collect()
    assert a == b
    assert warehouse.conform(loads, "sales").schema["sale_date"].dataType.typeName() == "timestamp_ntz"
    with pytest.raises(ValueError):
        warehouse.conform(loads.drop("payment_method"), "sales")


def test_decimal_profile_rounds_and_overflows(spark):
    prepare_session(spark)
    ok = _rows(spark, [("a", _t(1), "n", "k", "u", 1, 1.005, 2.675, "card", "f", 1)])
    r = warehouse.conform(ok, "sales", "decimal").collect()[0]
    assert str(r.unit_price) == "1.01" and str(r.sales_amount) == "2.68"
    big = _rows(spark, [("a", _t(1), "n", "k", "u", 1, 1.0, 1e10, "card", "f", 1)])
    with pytest.raises(Exception):
        warehouse.conform(big, "sales", "decimal").collect()


def test_failed_load_keeps_earlier_tables(spark, scratch):
    loads = _rows(spark, LOADS)
    wh = warehouse.Warehouse(spark, f"{scratch}/wh")
    with wh.load() as load:
        load.full_refresh("sales", loads)
    before = wh.current_path("sales")
    with pytest.raises(ValueError):
        with wh.load() as load:
            load.full_refresh("sales", loads.where(F.col("batch_id") == 1))
            load.full_refresh("products", loads)
    assert wh.current_path("sales") == before
    assert wh.read("sales").count() == len(LOADS)


def test_create_tables_gives_empty_typed_tables(spark, scratch):
    wh = warehouse.Warehouse(spark, f"{scratch}/wh")
    counts = {r.table_name: r.row_count for r in wh.create_tables("decimal").collect()}
    assert counts == {"products": 0, "customers": 0, "sales": 0, "inventory": 0}
    assert str(wh.read("sales").schema["unit_price"].dataType) == "DecimalType(12,2)"


def test_jdbc_round_trip_keeps_rows_and_plain_names(spark):
    from tillflow import jobs

    loads = _rows(spark, LOADS)
    table = warehouse.conform(loads, "sales")
    url = "jdbc:derby:memory:tillflow_test;create=true"
    warehouse.write_jdbc(table, url, "retail_data.sales")
    back = warehouse.read_jdbc(spark, url, "retail_data.sales")
    assert sorted(back.collect()) == sorted(table.collect())
    names = warehouse.read_jdbc(spark, url, "SYS.SYSTABLES").where("TABLENAME = 'SALES'").count()
    assert names == 1
    assert jobs.LOCAL_JDBC_URL.startswith("jdbc:derby:memory:")


def test_the_database_sums_exact_money(spark):
    table = warehouse.conform(_rows(spark, LOADS), "sales", "decimal")
    url = "jdbc:derby:memory:tillflow_totals;create=true"
    warehouse.write_jdbc(table, url, "retail_data.sales")
    stored = warehouse.read_jdbc(spark, url, "retail_data.sales")
    assert str(stored.schema["sales_amount"].dataType) == "DecimalType(12,2)"
    want = table.agg(F.count("*"), F.sum("sales_amount").cast("double")).first()
    assert warehouse.jdbc_totals(spark, url, "retail_data.sales", "sales_amount").collect() == [want]
    assert warehouse.jdbc_totals(spark, url, "retail_data.sales").first() == (want[0], None)


def test_later_loads_keep_decimal_types(spark, scratch):
    loads = _rows(spark, LOADS)
    wh = warehouse.Warehouse(spark, f"{scratch}/wh")
    wh.create_tables("decimal")
    for batch in (1, 2, 3, 3):
        with wh.load() as load:
            load.append_dedup("sales", loads.where(F.col("batch_id") == batch))
    stored = wh.read("sales")
    assert str(stored.schema["sales_amount"].dataType) == "DecimalType(12,2)"
    assert {r.sale_id: str(r.sales_amount) for r in stored.collect()} == {"a": "6.00", "b": "2.00", "c": "1.00"}
    with wh.load() as load:
        load.full_refresh("sales", loads)
    assert str(wh.read("sales").schema["quantity"].dataType) == "DecimalType(10,0)"
