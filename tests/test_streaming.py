"""Streaming loads: same result as the batch jobs, whatever the triggers and restarts."""

import os

import pytest
from pyspark.sql import functions as F

import compare
from tillflow import jobs
from tillflow.operators import silver, warehouse
from tillflow.plans import sync
from tillflow.settings import prepare_session
from tillflow.sources.tables import read_raw


@pytest.fixture(scope="module")
def landing(spark, small):
    """The small raw sales split into one Parquet folder per group of batches."""
    prepare_session(spark)
    import tempfile

    root = tempfile.mkdtemp(prefix="tillflow-landing-")
    raw = read_raw(spark, small, "sales")
    bounds = list(raw.select(F.percentile_approx("batch_id", [0.3, 0.6, 0.9])).first()[0])
    edges = [-1, *bounds, 10**9]
    for i in range(len(edges) - 1):
        part = raw.where((F.col("batch_id") > edges[i]) & (F.col("batch_id") <= edges[i + 1]))
        part.coalesce(1).write.parquet(f"{root}/part{i}")
    return root, [f"{root}/part{i}" for i in range(len(edges) - 1)]


def _stage(spark, parts, target, upto):
    import shutil

    os.makedirs(target, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(f"{target}/{i}-{f}"):
                shutil.copy(f"{p}/{f}", f"{target}/{i}-{f}")
                # Batches land in ascending order: later groups get later times.
                os.utime(f"{target}/{i}-{f}", (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


def _brute_windows(spark, small, hours=48):
    import collections
    import datetime as dt

    rows = silver.clean_sales(read_raw(spark, small, "sales").drop("landed_at")).where(
        F.col("sale_date").isNotNull() & F.col("branch_id").isNotNull()
    ).select("batch_id", "branch_id", "sale_date", "sales_amount").collect()
    by_batch = collections.defaultdict(list)
    for r in rows:
        by_batch[r.batch_id].append(r)
    seen = None
    out = collections.defaultdict(lambda: [0, 0.0])
    for b in sorted(by_batch):
        limit = None if seen is None else seen - dt.timedelta(hours=hours)
        for r in by_batch[b]:
            if limit is None or r.sale_date >= limit:
                k = (r.branch_id, r.sale_date.replace(minute=0, second=0, microsecond=0))
                out[k][0] += 1
                out[k][1] += r.sales_amount
        m = max(r.sale_date for r in by_batch[b])
        seen = m if seen is None else max(seen, m)
    return sorted((k[0], k[1].isoformat(), v[0], round(v[1], 6)) for k, v in out.items())


def test_registered_stream_job_runs_on_a_table_file(spark, small):
    out = jobs.batch_quality_stream(spark, small)
    assert out.count() == read_raw(spark, small, "sales").select("batch_id").distinct().count()


def test_failing_validation_keeps_the_earlier_warehouse(spark, small, scratch, monkeypatch):
    raw = {d: read_raw(spark, small, d) for d in ("sales", "products", "customers", "inventory")}
    store = warehouse.Warehouse(spark, f"{scratch}/warehouse")
    sync.warehouse_sync(raw, None, store, f"{scratch}/first")
    before = {t: store.current_path(t) for t in raw}

    def fail(*_):
        raise ValueError("a check failed")

    monkeypatch.setattr(sync, "validation_rows", fail)
    with pytest.raises(ValueError):
        sync.warehouse_sync(raw, None, store, f"{scratch}/second")
    assert {t: store.current_path(t) for t in raw} == before


def _pieces(raw, count):
    """The raw rows by landing batch, dealt to ``count`` micro-batches in order."""
    edges = [-1, *raw.select(F.percentile_approx("batch_id", [i / count for i in range(1, count)])).first()[0], 10**9]
    return [raw.where((F.col("batch_id") > low) & (F.col("batch_id") <= high)) for low, high in zip(edges, edges[1:])]
