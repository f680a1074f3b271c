"""The partly rewritten sales table equals a full merge, and untouched files stay in place."""

import pytest
from pyspark.sql import functions as F

import compare
from tillflow.operators import warehouse
from tillflow.operators.activity import active_customers, activity_days
from tillflow.operators.keyed_table import KeyedSales
from tillflow.plans.sync import sales_loads
from tillflow.settings import prepare_session
from tillflow.sources.tables import read_raw, read_table


@pytest.fixture
def tables(spark, small):
    prepare_session(spark)
    return sales_loads(read_raw(spark, small, "sales")), read_table(spark, small, "wh_sales")


def _full_merge(cleaned, existing):
    loads = cleaned.select(*warehouse.conformed_columns(cleaned, "sales"), "batch_id")
    return warehouse.append_dedup(warehouse.conform(existing, "sales"), loads)


def _numbers(log):
    return sorted(tuple(r) for r in log.collect())


def test_loads_in_parts_equal_one_full_merge(spark, tables, scratch):
    cleaned, existing = tables
    parts, whole = KeyedSales(spark, f"{scratch}/parts", rows_per_file=150), KeyedSales(spark, f"{scratch}/whole")
    parts.create(existing)
    whole.create(existing)
    for low, high in ((0, 100), (100, 400), (400, 10_000)):
        parts.load(cleaned.where((F.col("batch_id") >= low) & (F.col("batch_id") < high)))
    whole.load(cleaned)
    assert _numbers(parts.log()) == _numbers(whole.log())
    want = compare.rows_of_spark(_full_merge(cleaned, existing))
    assert compare.rows_of_spark(parts.read()) == want == compare.rows_of_spark(whole.read())
    files = parts.files()
    assert len(files) > 3 and sum(n for _, _, n in files) == len(want)


def test_small_load_leaves_other_files_in_place(spark, tables, scratch):
    cleaned, existing = tables
    table = KeyedSales(spark, f"{scratch}/sales", rows_per_file=150)
    table.create(existing)
    table.load(cleaned)
    before, log = table.files(), _numbers(table.log())
    stored = table.read().where("sale_id IS NOT NULL")
    one = stored.orderBy(F.desc("sale_id")).limit(1).withColumn("batch_id", F.lit(90_000).cast("long"))
    table.load(one.withColumn("sales_amount", F.col("sales_amount") + 1))
    after = table.files()
    kept = {path for path, _, _ in before} & {path for path, _, _ in after}
    assert len(before) > 3 and len(kept) == len(before) - 1
    assert _numbers(table.log())[-1][1:] == (1, 0, 1, 0, log[-1][-1])
    # Loading a logged batch again, or rows that are stored already, changes no file.
    table.load(cleaned.where(F.col("batch_id") == log[-1][0]))
    same = table.read().where("sale_id IS NOT NULL").limit(5).withColumn("batch_id", F.lit(90_001).cast("long"))
    table.load(same)
    assert table.files() == after and _numbers(table.log())[-1][1:] == (5, 0, 0, 5, log[-1][-1])


def test_load_shuffles_its_rows_once(spark, tables, scratch):
    cleaned, existing = tables
    table, plans = KeyedSales(spark, f"{scratch}/sales", rows_per_file=150), []
    table.create(existing)
    write = table._write
    table._write = lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or write(rows)
    table.load(cleaned)
    assert len(plans) == 1 and plans[0].count("Exchange rangepartitioning") == 1 == plans[0].count("Exchange")


def test_stopped_load_leaves_the_table_as_it_was(spark, tables, scratch):
    cleaned, existing = tables
    table = KeyedSales(spark, f"{scratch}/sales")
    table.create(existing)
    before, write = table.files(), table._counts
    table._counts = lambda *args: write(*args).withColumn("new_sales", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        table.load(cleaned)
    table._counts = write
    assert table.files() == before and table.log().count() == 0
    table.load(cleaned)
    assert compare.rows_of_spark(table.read()) == compare.rows_of_spark(_full_merge(cleaned, existing))


def test_activity_of_loads_combines(spark, tables):
    cleaned, _ = tables
    early, late = cleaned.where("batch_id < 300"), cleaned.where("batch_id >= 300")
    parts = activity_days(early).union(activity_days(late)).distinct()
    assert compare.rows_of_spark(active_customers(parts)) == compare.rows_of_spark(active_customers(activity_days(cleaned)))
