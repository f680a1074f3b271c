import compare
from tillflow import jobs
from tillflow.operators import withdrawal
from tillflow.plans.medallion import newest_run
from tillflow.sources.tables import read_raw, read_table


def _rows(spark, root):
    return {name: compare.rows_of_spark(table) for name, table in withdrawal.read_sales_tables(spark, root).items()}


def test_withdrawing_twice_changes_nothing_and_restoring_gives_all_back(spark, small, tmp_path):
    raw, existing, root = read_raw(spark, small, "sales"), read_table(spark, small, "wh_sales"), str(tmp_path)
    seen = []
    for withdrawn in (None, (300, 400), (300, 400), None):
        withdrawal.build_sales_tables(raw, existing, root, withdrawn)
        seen.append(_rows(spark, root))
    assert seen[1] == seen[2] and seen[0] == seen[3]
    assert all(seen[0][name] != seen[1][name] for name in withdrawal.TABLES)
    assert seen[0]["warehouse_sales"] == compare.rows_of_spark(jobs.sales_append_dedup(spark, small))


def test_withdrawing_from_a_whole_run_merges_only_the_lost_sales_again(spark, small, tmp_path, monkeypatch):
    raw, existing = read_raw(spark, small, "sales"), read_table(spark, small, "wh_sales")
    withdrawal.build_sales_tables(raw, existing, f"{tmp_path}/anew", (300, 400))
    withdrawal.build_sales_tables(raw, existing, f"{tmp_path}/whole")
    whole, merged, merge = newest_run(spark, f"{tmp_path}/whole"), [], withdrawal._merged
    monkeypatch.setattr(withdrawal, "_merged", lambda *args: merged.append(merge(*args)) or merged[-1])
    withdrawal.build_sales_tables(raw, existing, f"{tmp_path}/whole", (300, 400), whole)
    assert _rows(spark, f"{tmp_path}/whole") == _rows(spark, f"{tmp_path}/anew")
    assert 0 < merged[0].count() < spark.read.parquet(f"{whole}/warehouse_sales").count() / 2


def test_file_falls_back_to_its_newest_version_outside_the_range(spark):
    rows = [("a", 1), ("a", 5), ("b", 5), ("c", 9), ("d", None)]
    raw = spark.createDataFrame(rows, "source_file string, batch_id long")
    assert sorted(map(str, withdrawal.without_batches(raw, 4, 6).collect())) == sorted(
        ["Row(source_file='a', batch_id=1)", "Row(source_file='c', batch_id=9)", "Row(source_file='d', batch_id=None)"]
    )


def test_branch_days_that_appear_vanish_or_differ(spark):
    schema = "sale_day date, branch_id string, total_sales_amount double, total_units_sold long, transaction_count long"
    table = lambda *rows: spark.createDataFrame(rows, "day string, b string, a double, u long, t long").selectExpr("cast(day as date)", "b", "a", "u", "t").toDF(*[c.split()[0] for c in schema.split(", ")])
    before = table(("2025-01-01", "x", 1.0, 1, 1), ("2025-01-02", "x", 1.0, 1, 1), ("2025-01-03", "x", None, 1, 1))
    after = table(("2025-01-01", "x", 2.0, 1, 1), ("2025-01-03", "x", None, 1, 1), ("2025-01-04", "X", 3.0, 1, 1))
    got = {(str(r.sale_day), r.branch_id): (r.amount_before, r.amount_after) for r in withdrawal.changed_days(before, after).collect()}
    assert got == {("2025-01-01", "x"): (1.0, 2.0), ("2025-01-02", "x"): (1.0, None), ("2025-01-04", "X"): (None, 3.0)}
