from tillflow.operators import silver, stock_flow

INVENTORY = "inventory_id string, branch_id string, product_id string, on_hand_quantity string, reorder_level string, stock_status string, updated_at string, source_file string, batch_id long"


def test_later_pieces_of_a_count_file_add_to_it(spark):
    row = lambda item, batch, units="5", file="f": (item, "b", "p", units, "1", "ok", "2025-01-01", file, batch)
    rows = [row("i1", 1), row("i1", 2), row("i1", 2), row("i2", 1), row(None, 1), row("NA", 2), row("NA", 2), row("i1", 1, file="g")]
    kept = silver.latest_counts(spark.createDataFrame(rows, INVENTORY)).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, rows[1:]))


def test_sales_between_counts_explain_the_change(spark):
    row = lambda item, units, at, batch=1: (item, "b", "p", units, "1", "ok", at, f"f{at[:10]}", batch)
    counts = spark.createDataFrame([
        row("i1", "10", "2025-01-01T06:00:00"), row("i1", "12", "2025-01-01T07:00:00"), row(None, "3", "2025-01-01T07:00:00"),
        row("i1", "null", "2025-01-03T07:00:00"), row("i1", "9", "2025-01-05T07:00:00"), row("i1", "20", "2025-01-06T07:00:00"),
    ], INVENTORY)
    sales = spark.createDataFrame(
        [("b", "p", "2025-01-01", 4), ("b", "p", "2025-01-04", 3), ("b", "p", "2025-01-04", -1), ("b", "p", "2025-01-05", 2), ("B", "p", "2025-01-02", 9), ("b", "p", None, 9)],
        "branch_id string, product_id string, day string, quantity long",
    ).selectExpr("branch_id", "product_id", "cast(day as timestamp) as sale_date", "quantity")
    got = [tuple(r)[4:] for r in stock_flow.stock_changes(counts, sales).orderBy("count_day").collect()]
    assert got == [(15, 6, 9, 0), (9, 2, 20, 13)]
