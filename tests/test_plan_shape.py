"""Plan checks: no Python in the hot path, no shuffle in cleaning, filters pushed."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tillflow import jobs
from tillflow.operators import gold, quality, silver
from tillflow.settings import prepare_session
from tillflow.sources.tables import read_raw, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("dataset", ["sales", "products", "customers", "inventory"])
def test_cleaning_is_one_stage_without_python(spark, small, dataset):
    prepare_session(spark)
    text = plan_text(silver.CLEANERS[dataset](read_raw(spark, small, dataset)))
    assert "Exchange" not in text
    assert not any(node in text for node in PYTHON_NODES)
    assert "* Project" in text


def test_range_violations_push_the_disjunction_to_the_scan(spark, small):
    prepare_session(spark)
    text = plan_text(quality.range_violations(read_table(spark, small, "wh_sales")))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "Or(" in pushed[0] and "LessThan(sales_amount" in pushed[0]


ANALYTICS = [
    "category_daily_sales", "branch_month_rollup", "customer_sales_summary", "top_products_by_branch",
    "payment_mix", "hourly_sales_profile", "rolling_7day_sales", "branch_month_rank",
    "daily_distinct_customers", "returns_summary", "branch_day_gaps", "product_pair_counts",
    "approx_distinct_customers", "approx_amount_quantiles", "duplicate_sale_ids", "file_version_changes",
    "late_arrival_profile", "orphan_sale_keys", "price_consistency", "catalog_price_drift",
    "customer_email_clash", "customer_history", "product_latest", "inventory_latest",
]


@pytest.mark.parametrize("name", ANALYTICS)
def test_no_python_in_query_plans(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small))
    assert not any(node in text for node in PYTHON_NODES), name


def test_daily_sales_does_not_depend_on_partitioning(spark, small):
    prepare_session(spark)
    s = silver.silver_from_raw(read_raw(spark, small, "sales"), "sales")
    one = sorted(gold.daily_sales(s.repartition(1)).collect())
    many = sorted(gold.daily_sales(s.repartition(16, F.rand(5))).collect())
    assert one == many


def _without_size_limit(spark, build):
    """The plan of ``build()`` when Spark sends no table to every task on its own account."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        return build()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)


def test_current_rows_are_not_shuffled(spark):
    from tillflow.sources import history

    raw = spark.range(10).selectExpr("id", "'f' AS source_file", "id AS batch_id")
    plan = _without_size_limit(spark, lambda: history.current_versions(raw))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_landed_extracts_are_not_shuffled_by_file(spark, scratch, monkeypatch):
    from tillflow.schemas import DATA_COLUMNS
    from tillflow.sources import history

    staged, tables = f"{scratch}/stage", []
    lines = spark.range(3).selectExpr(*[f"string(id) AS {c}" for c in DATA_COLUMNS["sales"]])
    lines.write.option("header", True).csv(f"{staged}/batch_id=1")
    arrivals = spark.range(9).selectExpr("id AS batch_id", "id || '.csv' AS source_file", "timestamp_seconds(id) AS landed_at")
    monkeypatch.setattr(history, "_write_by_batch", lambda table, path: tables.append(table))

    def land():
        history.land_batches(spark, staged, "sales", arrivals, f"{scratch}/history")
        return tables[0]

    plan = _without_size_limit(spark, land)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_files_landed_once_are_not_shuffled(spark):
    from tillflow.operators import audit
    from tillflow.schemas import DATA_COLUMNS

    raw = spark.range(10).selectExpr("'f' AS source_file", "id AS batch_id", *[f"string(id) AS {c}" for c in DATA_COLUMNS["sales"]])
    assert _without_size_limit(spark, lambda: audit.file_version_changes(raw)).count("BroadcastHashJoin") >= 3


def test_sample_sends_stratum_sizes_to_the_rows(spark, monkeypatch):
    from pyspark.sql import functions as F

    from tillflow.operators import sketches

    pools = []
    monkeypatch.setattr(sketches, "weight_before", lambda df, *_: pools.append(df) or df.withColumn("_before", F.lit(0)))
    sketches.stratified_sample(spark.range(10).selectExpr("id", "string(id % 2) AS branch_id"), 1)
    assert _without_size_limit(spark, lambda: pools[0]).count("BroadcastHashJoin") >= 4


def test_task_sizes_are_bounded_unless_the_session_has_its_own(spark):
    from tillflow.settings import TASK_SIZES, prepare_session

    for name, (default, size) in TASK_SIZES.items():
        before = spark.conf.get(name)
        try:
            for own, kept in ((default, size), ("5m", "5m")):
                spark.conf.set(name, own)
                prepare_session(spark)
                assert spark.conf.get(name) == kept
        finally:
            spark.conf.set(name, before)
