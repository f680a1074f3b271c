"""Raw history: current versions, as-of reads and landing extract files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillflow.schemas import DATA_COLUMNS
from tillflow.settings import prepare_session
from tillflow.sources import extracts, history

SALES = list(DATA_COLUMNS["sales"])
HEADER = ",".join(SALES)


def _raw(spark, rows):
    cols = ", ".join(f"{c} string" for c in SALES) + ", source_file string, batch_id bigint"
    return spark.createDataFrame(rows, cols)


def _row(sale, amount, file, batch):
    return (sale, "2024-05-01T10:00:00", "n", "k", "u", "1", "1.00", amount, "card", file, batch)


def test_current_versions_and_as_of(spark):
    prepare_session(spark)
    raw = _raw(spark, [_row("a", "1.00", "f1", 1), _row("a", "2.00", "f1", 3), _row("b", "1.00", "f2", 2)])
    cur = sorted((r.sale_id, r.sales_amount) for r in history.current_versions(raw).collect())
    assert cur == [("a", "2.00"), ("b", "1.00")]
    early = sorted((r.sale_id, r.sales_amount) for r in history.as_of(raw, 2).collect())
    assert early == [("a", "1.00"), ("b", "1.00")]
    assert history.as_of(raw, 0).count() == 0


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_scan_binds_by_header_and_keeps_awkward_fields(spark, scratch):
    prepare_session(spark)
    # Made-up extract lines with quoted commas, doubled quotes and a line break.
    _write(f"{scratch}/a/a+b c.csv", HEADER + '\nx1,2024-05-01,n,"k,1",u1,1,1.00,1.00," ca""rd "\n'
           'x2,2024-05-01,n,k2,u1,NA,1.00,"1.00","multi\nline"\n')
    rev = ",".join(reversed(SALES))
    _write(f"{scratch}/b/r.csv", rev + "\ncard,2.00,2.00,2,u2,k3,s,2024-05-02,x3\n")
    out = extracts.scan_batches(spark, [f"{scratch}/a", f"{scratch}/b"], SALES)
    rows = {r.sale_id: r for r in out.collect()}
    assert rows["x1"].product_id == "k,1" and rows["x1"].payment_method == ' ca"rd '
    assert rows["x1"].source_file == "a+b c.csv"
    assert rows["x2"].quantity is None and rows["x2"].payment_method == "multi\nline"
    assert rows["x3"].branch_id == "s" and rows["x3"].quantity == "2"


def test_scan_raises_when_headers_of_a_batch_disagree(spark, scratch):
    _write(f"{scratch}/m/a.csv", HEADER + "\nx1,2024-05-01,n,k,u,1,1.00,1.00,card\n")
    _write(f"{scratch}/m/b.csv", ",".join(reversed(SALES)) + "\ncard,1.00,1.00,1,u,k,n,2024-05-01,x2\n")
    with pytest.raises(Exception):
        extracts.scan_extracts(spark, f"{scratch}/m", SALES).collect()


def test_landing_retry_replaces_only_its_batch(spark, scratch):
    prepare_session(spark)
    _write(f"{scratch}/s1/batch_id=1/f1.csv", HEADER + "\nx1,2024-05-01,n,k,u,1,1.00,1.00,card\n")
    _write(f"{scratch}/s1/batch_id=2/f2.csv", HEADER + "\nx2,2024-05-02,n,k,u,1,2.00,2.00,card\n")
    _write(f"{scratch}/s1/batch_id=2/empty.csv", HEADER + "\n")
    at = dt.datetime(2024, 5, 3)
    arrivals = spark.createDataFrame(
        [(1, "f1.csv", at), (2, "f2.csv", at), (2, "empty.csv", at)], "batch_id long, source_file string, landed_at timestamp"
    )
    hist = f"{scratch}/history"
    history.land_batches(spark, f"{scratch}/s1", "sales", arrivals, hist)
    _write(f"{scratch}/s2/batch_id=2/f2.csv", HEADER + "\nx2,2024-05-02,n,k,u,1,2.00,9.00,card\n")
    history.land_batches(spark, f"{scratch}/s2", "sales", arrivals.where(F.col("batch_id") == 2), hist)
    rows = sorted((r.sale_id, r.sales_amount, r.batch_id) for r in history.read_history(spark, hist, "sales").collect())
    assert rows == [("x1", "1.00", 1), ("x2", "9.00", 2)]
    listing = history.read_listing(spark, hist).where(F.col("batch_id") == 1).collect()
    assert [r.source_file for r in listing] == ["f1.csv"]


def test_latest_extract_is_chosen_by_name(spark, scratch):
    _write(f"{scratch}/x/x_9.csv", HEADER + "\nn9,2024-05-01,n,k,u,1,1.00,1.00,card\n")
    _write(f"{scratch}/x/x_10.csv", HEADER + "\nn10,2024-05-01,n,k,u,1,1.00,1.00,card\n")
    _write(f"{scratch}/x/notes.txt", "not an extract\n")
    rows = extracts.scan_latest_extract(spark, f"{scratch}/x", SALES).collect()
    assert [(r.sale_id, r.source_file) for r in rows] == [("n9", "x_9.csv")]
    os.makedirs(f"{scratch}/empty", exist_ok=True)
    with pytest.raises(Exception):
        extracts.latest_extract_path(spark, f"{scratch}/empty")


def test_retry_without_rows_clears_its_batch_and_text_stays(spark, scratch):
    # Made-up extracts; the second landing of batch 1 holds only a header.
    header = ",".join(history.DATA_COLUMNS["sales"])
    line = "S1,2025-01-01, Central ,P1,N/A,1,2.00,2.00,NULL"
    arrivals = spark.sql("SELECT 1L AS batch_id, 'a.csv' AS source_file, TIMESTAMP '2025-01-02' AS landed_at")
    _write(f"{scratch}/one/batch_id=1/a.csv", f"{header}\n{line}\n")
    history.land_batches(spark, f"{scratch}/one", "sales", arrivals, f"{scratch}/history")
    row = history.read_history(spark, f"{scratch}/history", "sales").first()
    assert (row.customer_id, row.payment_method) == ("N/A", "NULL")
    _write(f"{scratch}/two/batch_id=1/a.csv", f"{header}\n")
    history.land_batches(spark, f"{scratch}/two", "sales", arrivals, f"{scratch}/history")
    assert history.read_history(spark, f"{scratch}/history", "sales").count() == 0


def test_stopped_landing_leaves_the_earlier_one_readable(spark, scratch):
    prepare_session(spark)
    # Made-up extracts; the second landing of the batch stops before its listing is written.
    arrivals = spark.sql("SELECT 1L AS batch_id, 'a.csv' AS source_file, TIMESTAMP '2025-01-02' AS landed_at")
    hist = f"{scratch}/history"
    _write(f"{scratch}/one/batch_id=1/a.csv", HEADER + "\nx1,2024-05-01,n,k,u,1,1.00,1.00,card\n")
    history.land_batches(spark, f"{scratch}/one", "sales", arrivals, hist)
    _write(f"{scratch}/two/batch_id=1/a.csv", HEADER + "\nx1,2024-05-01,n,k,u,1,1.00,7.00,card\n")
    broken = arrivals.withColumn("landed_at", F.when(F.rand() >= 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("landed_at")))
    with pytest.raises(Exception, match="stopped"):
        history.land_batches(spark, f"{scratch}/two", "sales", broken, hist)
    original = history._write_by_batch
    try:
        history._write_by_batch = lambda table, path: original(table, path) if "/rows/" in path else None
        history.land_batches(spark, f"{scratch}/two", "sales", arrivals, hist)
    finally:
        history._write_by_batch = original
    assert [r.sales_amount for r in history.read_history(spark, hist, "sales").collect()] == ["1.00"]
    history.land_batches(spark, f"{scratch}/two", "sales", arrivals, hist)
    assert [r.sales_amount for r in history.read_history(spark, hist, "sales").collect()] == ["7.00"]


def test_only_files_with_quoted_line_breaks_stay_whole(spark, scratch):
    prepare_session(spark)
    # Made-up lines: one file has a break inside quotes, the other is long and plain.
    lines = [f'x{i},2024-05-01,n,"k,{i}",u,1,1.00,1.00,card' for i in range(4000)]
    _write(f"{scratch}/e/plain.csv", "\n".join([HEADER, *lines]) + "\n")
    _write(f"{scratch}/e/broken.csv", HEADER + '\ny1,2024-05-01,n,k,u,1,1.00,1.00,"ca\nrd"\ny2,2024-05-01,n,k,u,1,1.00,1.00,card\n')
    assert [p.rsplit("/", 1)[1] for p in extracts.files_with_line_breaks(spark, f"{scratch}/e")] == ["broken.csv"]
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "40000")
    try:
        found = extracts.scan_extracts(spark, f"{scratch}/e", SALES)
        rows = found.select("*", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(r.sale_id for r in rows) == sorted([f"x{i}" for i in range(4000)] + ["y1", "y2"])
    assert {r.payment_method for r in rows if r.sale_id == "y1"} == {"ca\nrd"}
    assert len({r.part for r in rows if r.source_file == "plain.csv"}) > 2


def test_header_of_many_files_is_read_from_one(spark, scratch):
    for i in range(40):
        _write(f"{scratch}/many/f{i}.csv", HEADER + f"\nx{i},2024-05-01,n,k,u,1,1.00,1.00,card\n")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("many-headers", "")
    try:
        found = extracts.scan_extracts(spark, f"{scratch}/many", SALES, multi_line=False)
    finally:
        spark.sparkContext.setJobGroup("later", "")
    stages = [s for job in tracker.getJobIdsForGroup("many-headers") for s in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(s).numTasks < 40 for s in stages)
    assert found.count() == 40


def test_landed_batch_lies_in_few_files(spark, scratch):
    prepare_session(spark)
    for i in range(12):
        _write(f"{scratch}/s/batch_id=1/f{i}.csv", HEADER + f"\nx{i},2024-05-01,n,k,u,1,1.00,1.00,card\n")
    arrivals = spark.sql("SELECT 1L AS batch_id, 'f0.csv' AS source_file, TIMESTAMP '2025-01-02' AS landed_at")
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "1000")
    try:
        history.land_batches(spark, f"{scratch}/s", "sales", arrivals, f"{scratch}/history")
    finally:
        spark.conf.set(name, before)
    landed = history.read_history(spark, f"{scratch}/history", "sales")
    assert landed.count() == 12
    assert spark.read.parquet(f"{scratch}/history/rows").select("_metadata.file_path").distinct().count() == 1
