"""Composite runs: the JSON report keeps nulls, a failed build publishes nothing."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from tillflow import jobs
from tillflow.operators import gold, quality, silver
from tillflow.plans import medallion, report
from tillflow.schemas import DATASETS
from tillflow.settings import prepare_session
from tillflow.sources.storage import committed_children
from tillflow.sources.tables import read_raw


def test_report_writes_nulls_and_keeps_earlier_reports(spark, small, scratch):
    prepare_session(spark)
    s = {d: silver.silver_from_raw(read_raw(spark, small, d), d) for d in DATASETS}
    s["sales"] = s["sales"].where(F.lit(False))
    at = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    rep = quality.quality_report(s, gold.daily_sales(s["sales"]), at, "warehouse")
    first = report.write_quality_report(rep, scratch, at)
    second = report.write_quality_report(rep, scratch, at + dt.timedelta(seconds=1))
    assert first.endswith("quality_report_20260102T030405Z")
    assert second != first and len(glob.glob(f"{scratch}/quality_report_*")) == 2
    text = open(glob.glob(f"{first}/part-*.json")[0]).read()
    doc = json.loads(text)
    assert doc["datasets"]["sales"]["min_sales_amount"] is None
    assert '"min_sales_amount":null' in text
    assert doc["datasets"]["sales"]["row_count"] == 0
    assert doc["gold"] == {"daily_sales_rows": 0, "daily_sales_total": 0.0}
    back = report.read_quality_report(spark, first, rep.schema).collect()[0]
    assert back.report_name == "quality_report_20260102T030405Z" and back.sales_min_amount is None


def _raw_tables(spark, small, bad_date: bool):
    raws = {d: read_raw(spark, small, d) for d in DATASETS}
    if bad_date:
        # A made-up landed row whose sale date does not parse.
        junk = spark.createDataFrame(
            [("S0000000000", "junk", "north", "P1", "C1", "1", "1.00", "1.00", "card", "sales_x.csv", 1,
              dt.datetime(2025, 1, 2))],
            raws["sales"].schema,
        )
        raws["sales"] = raws["sales"].unionByName(junk)
    return raws


def test_failed_build_publishes_nothing_and_rerun_is_stable(spark, small, scratch):
    prepare_session(spark)
    with pytest.raises(Exception):
        medallion.medallion_build(spark, _raw_tables(spark, small, True), scratch).collect()
    assert not [p for p in committed_children(spark, scratch) if committed_children(spark, p)]
    assert not glob.glob(f"{scratch}/run-*/manifest/_SUCCESS")
    a = sorted(medallion.medallion_build(spark, _raw_tables(spark, small, False), scratch).collect())
    b = sorted(medallion.medallion_build(spark, _raw_tables(spark, small, False), scratch).collect())
    assert a == b and len(a) == 10
    assert len(glob.glob(f"{scratch}/run-*/manifest/_SUCCESS")) == 2


def test_report_reads_the_newest_complete_run(spark, small, scratch):
    prepare_session(spark)
    with pytest.raises(FileNotFoundError):
        report.stored_report(spark, scratch)
    raws = _raw_tables(spark, small, False)
    medallion.medallion_build(spark, {d: raw.where("batch_id <= 400") for d, raw in raws.items()}, scratch)
    early = report.stored_report(spark, scratch).collect()
    with pytest.raises(Exception):
        medallion.medallion_build(spark, _raw_tables(spark, small, True), scratch)
    assert report.stored_report(spark, scratch).collect() == early
    medallion.medallion_build(spark, raws, scratch)
    assert report.stored_report(spark, scratch).collect() != early


def test_jobs_read_the_stored_silver_tables(spark, small, scratch):
    medallion.medallion_build(spark, _raw_tables(spark, small, False), scratch)
    for job in (jobs.daily_sales, jobs.inventory_latest, jobs.customer_sales_summary):
        from_tables, from_raw = job(spark, scratch), job(spark, small)
        assert sorted(map(str, from_tables.collect())) == sorted(map(str, from_raw.collect()))
    plan = jobs.customer_sales_summary(spark, scratch)
    assert all("/run-" in file for file in plan.inputFiles())
