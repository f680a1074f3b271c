"""Runnable jobs over a data folder.

Each job takes a SparkSession and the folder holding the landed tables
(``raw_sales``, ``raw_products``, ``raw_customers``, ``raw_inventory``,
``landed_files``, ``bucket_objects``, ``wh_sales``; see
``tillflow.sources.tables``) and returns a DataFrame. Jobs that work on Silver
tables alone also take the folder where ``medallion_build`` put its tables, and
then read those instead of cleaning the landed rows again. Jobs whose purpose is to
write a table write it under the session's shared checkpoint folder and
return the table as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import (
    activity,
    analytics,
    audit,
    basket,
    entities,
    gold,
    identities,
    keyed_table,
    quality,
    retention,
    revisions,
    segments,
    silver,
    sketches,
    stock_flow,
    transfers,
    warehouse,
    withdrawal,
)
from tillflow.plans import medallion, report, sync
from tillflow.schemas import DATASETS, PROFILES
from tillflow.settings import prepare_session, run_folder
from tillflow.sources import history
from tillflow.sources.sinks import publish
from tillflow.sources.tables import read_raw, read_table, table_path
from tillflow.streaming import loads


def _silver(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Silver ``dataset``: as stored by the newest build if ``folder`` holds one, else cleaned from the landed rows."""
    run = medallion.find_run(spark, folder)
    if run is not None:
        return medallion.read_run(spark, run)[dataset]
    return silver.silver_from_raw(read_raw(spark, folder, dataset), dataset)


def silver_frame(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """A Silver table as a plan, not written (input of the analytics jobs)."""
    prepare_session(spark)
    return _silver(spark, folder, dataset)


def silver_sales_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sales as a plan, not written."""
    return silver_frame(spark, folder, "sales")


def _published_silver(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    prepare_session(spark)
    return publish(_silver(spark, folder, dataset), run_folder(spark, f"silver_{dataset}"))


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the Silver sales table."""
    return _published_silver(spark, folder, "sales")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the Silver products table."""
    return _published_silver(spark, folder, "products")


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the Silver customers table."""
    return _published_silver(spark, folder, "customers")


def silver_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the Silver inventory table."""
    return _published_silver(spark, folder, "inventory")


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return Gold daily sales per branch and UTC day."""
    prepare_session(spark)
    result = gold.daily_sales(_silver(spark, folder, "sales"))
    return publish(result, run_folder(spark, "daily_sales"))


def inventory_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the Gold inventory snapshot."""
    prepare_session(spark)
    result = gold.inventory_snapshot(
        _silver(spark, folder, "inventory"), _silver(spark, folder, "products")
    )
    return publish(result, run_folder(spark, "inventory_snapshot"))


# ---------------------------------------------------------------------------
# Entity records


def _silver_plan(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    prepare_session(spark)
    return _silver(spark, folder, dataset)


def product_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current catalogue entry per product and branch."""
    return entities.product_latest(_silver_plan(spark, folder, "products"))


def customer_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current record per customer."""
    return entities.customer_latest(_silver_plan(spark, folder, "customers"))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of customer attributes across snapshots."""
    return entities.customer_history(_silver_plan(spark, folder, "customers"))


def customer_identity_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind every customer identifier and what that person bought."""
    return identities.merged_identities(_silver_plan(spark, folder, "customers"), _silver(spark, folder, "sales"))


def inventory_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest stock position per branch and product with reorder health."""
    return entities.inventory_latest(_silver_plan(spark, folder, "inventory"))


# ---------------------------------------------------------------------------
# Sales analytics


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return gold.daily_sales(_silver_plan(spark, folder, "sales"))


def category_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue and units per branch and product category."""
    return analytics.category_daily_sales(
        _silver_plan(spark, folder, "sales"), _silver(spark, folder, "products")
    )


def branch_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales with branch, month and grand-total levels."""
    return analytics.branch_month_rollup(_daily(spark, folder))


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer spend, visits and span with the current loyalty tier."""
    sales = _silver_plan(spark, folder, "sales")
    latest = entities.customer_latest(_silver(spark, folder, "customers"))
    return analytics.customer_sales_summary(sales, latest)


def top_products_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-selling products by revenue per branch."""
    return analytics.top_products_by_branch(_silver_plan(spark, folder, "sales"))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Payment method shares per branch and month."""
    return analytics.payment_mix(_silver_plan(spark, folder, "sales"))


def hourly_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by UTC weekday and hour per branch."""
    return analytics.hourly_sales_profile(_silver_plan(spark, folder, "sales"))


def rolling_7day_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day revenue per branch for every active day."""
    return analytics.rolling_7day_sales(_daily(spark, folder))


def branch_month_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly branch revenue ranks with change on the previous month."""
    return analytics.branch_month_rank(_daily(spark, folder))


def daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct customers per branch and day and per branch overall."""
    return analytics.daily_distinct_customers(_silver_plan(spark, folder, "sales"))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Different customers of the last 7, 28 and 91 days, for every day, per branch and in all."""
    return activity.active_customers(activity.activity_days(_silver_plan(spark, folder, "sales")))


def returns_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds and returns per branch and month."""
    return analytics.returns_summary(_silver_plan(spark, folder, "sales"))


def branch_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days without sales inside each branch's active period."""
    return analytics.branch_day_gaps(_daily(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    return analytics.rfm_segments(_silver_plan(spark, folder, "sales"))


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days of stock left per branch and product at the recent selling rate."""
    inv = entities.inventory_latest(_silver_plan(spark, folder, "inventory"))
    return analytics.stock_cover_days(inv, _silver(spark, folder, "sales"))


def reorder_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Items needing reorder ranked within each branch by recent demand."""
    inv = entities.inventory_latest(_silver_plan(spark, folder, "inventory"))
    cover = analytics.stock_cover_days(inv, _silver(spark, folder, "sales"))
    return analytics.reorder_candidates(cover, inv)


def branch_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which branch sends how many units of which product where, to cover reorder needs."""
    return transfers.branch_transfer_plan(entities.inventory_latest(_silver_plan(spark, folder, "inventory")))


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together in at least two transactions."""
    return basket.product_pair_counts(_silver_plan(spark, folder, "sales"))


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """One-to-one product association rules with support, confidence and lift."""
    return basket.association_rules(_silver_plan(spark, folder, "sales"))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per branch and month."""
    return sketches.approx_distinct_customers(_silver_plan(spark, folder, "sales"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount percentiles per branch."""
    return sketches.approx_amount_quantiles(_silver_plan(spark, folder, "sales"))


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with at least 0.1 percent of all sales lines."""
    return sketches.heavy_hitter_products(_silver_plan(spark, folder, "sales"))


def stratified_audit_sample(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Random audit sample of cleaned sales lines, stratified by branch."""
    return sketches.stratified_sample(_silver_plan(spark, folder, "sales"), seed)


def daily_sales_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """What every landing batch changed in daily sales, branch by branch and day by day."""
    prepare_session(spark)
    return revisions.daily_sales_revisions(read_raw(spark, folder, "sales"))


# ---------------------------------------------------------------------------
# Quality and audits


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every Silver and Gold table and of the warehouse sales table."""
    prepare_session(spark)
    s = {d: _silver(spark, folder, d) for d in DATASETS}
    return quality.row_counts({
        "silver_sales": s["sales"],
        "silver_products": s["products"],
        "silver_customers": s["customers"],
        "silver_inventory": s["inventory"],
        "daily_sales": gold.daily_sales(s["sales"]),
        "inventory_snapshot": gold.inventory_snapshot(s["inventory"], s["products"]),
        "wh_sales": read_table(spark, folder, "wh_sales"),
    })


def sales_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of key sales columns before and after cleaning."""
    return quality.sales_null_profile(read_raw(spark, folder, "sales"), _silver_plan(spark, folder, "sales"))


def amount_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest Silver amount per branch and overall."""
    return quality.amount_bounds(_silver_plan(spark, folder, "sales"))


def low_stock_count(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows labelled low stock, per branch and overall."""
    return quality.low_stock_count(_silver_plan(spark, folder, "inventory"))


def inventory_aggregate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and units per branch in Silver inventory and in the Gold snapshot."""
    inventory, products = _silver_plan(spark, folder, "inventory"), _silver(spark, folder, "products")
    return quality.inventory_aggregate_check(inventory, products, gold.inventory_snapshot(inventory, products))


def gold_total(spark: SparkSession, folder: str) -> DataFrame:
    """Gold daily sales grand total against the Silver total."""
    sales = _silver_plan(spark, folder, "sales")
    return quality.gold_total(gold.daily_sales(sales), sales)


def quality_report_json(spark: SparkSession, folder: str, generated_at: dt.datetime | None = None) -> DataFrame:
    """Write the quality report as run-stamped JSON and return it read back."""
    prepare_session(spark)
    at = generated_at or dt.datetime.now(dt.timezone.utc)
    s = {d: _silver(spark, folder, d) for d in DATASETS}
    rep = quality.quality_report(s, gold.daily_sales(s["sales"]), at, warehouse_target="warehouse")
    path = report.write_quality_report(rep, run_folder(spark, "reports"), at)
    return report.read_quality_report(spark, path, rep.schema)


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales rows repeated within one landed file version."""
    prepare_session(spark)
    return audit.exact_duplicate_rows(read_raw(spark, folder, "sales"))


def duplicate_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids with more than one distinct cleaned row."""
    return audit.duplicate_sale_ids(_silver_plan(spark, folder, "sales"))


def file_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each re-sent sales file changed against its previous version."""
    prepare_session(spark)
    return audit.file_version_changes(read_raw(spark, folder, "sales"))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lateness of landed sales rows per landing batch."""
    prepare_session(spark)
    return audit.late_arrival_profile(read_raw(spark, folder, "sales"))


def orphan_sale_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Sales product and customer ids with no matching record."""
    return audit.orphan_sale_keys(
        _silver_plan(spark, folder, "sales"), _silver(spark, folder, "products"), _silver(spark, folder, "customers")
    )


def orphan_inventory_products(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory records whose product is not in the catalogue."""
    return audit.orphan_inventory_products(_silver_plan(spark, folder, "inventory"), _silver(spark, folder, "products"))


def price_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose amount is off quantity times price by more than a cent."""
    return audit.price_consistency(_silver_plan(spark, folder, "sales"))


def catalog_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Till prices against the catalogue price in force at sale time."""
    return audit.catalog_price_drift(_silver_plan(spark, folder, "sales"), _silver(spark, folder, "products"))


def customer_email_clash(spark: SparkSession, folder: str) -> DataFrame:
    """Emails shared by more than one customer id."""
    return audit.customer_email_clash(_silver_plan(spark, folder, "customers"))


def stock_label_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory rows whose stock label disagrees with computed health."""
    prepare_session(spark)
    snap = gold.inventory_snapshot(_silver(spark, folder, "inventory"), _silver(spark, folder, "products"))
    return audit.stock_label_mismatch(snap)


# ---------------------------------------------------------------------------
# Warehouse checks


def count_reconciliation(spark: SparkSession, folder: str, expected_count: int | None = None) -> DataFrame:
    """Warehouse sales rows against the landed rows of their files."""
    prepare_session(spark)
    return quality.count_reconciliation(
        read_table(spark, folder, "wh_sales"), read_raw(spark, folder, "sales"), expected_count
    )


def warehouse_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in warehouse sales key columns."""
    prepare_session(spark)
    return quality.warehouse_null_check(read_table(spark, folder, "wh_sales"))


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse sales rows with out-of-range values."""
    prepare_session(spark)
    return quality.range_violations(read_table(spark, folder, "wh_sales"))


def warehouse_daily_check(spark: SparkSession, folder: str) -> DataFrame:
    """Daily branch sums of warehouse sales, null keys kept, ordered."""
    prepare_session(spark)
    return quality.warehouse_daily_check(read_table(spark, folder, "wh_sales"))


def gold_warehouse_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Days and branches where Gold daily sales and the warehouse sums disagree."""
    daily = gold.daily_sales(_silver_plan(spark, folder, "sales"))
    return quality.gold_warehouse_drift(daily, read_table(spark, folder, "wh_sales"))


def validation_pack(spark: SparkSession, folder: str) -> DataFrame:
    """The four validation checks as one table of (check, result JSON)."""
    prepare_session(spark)
    checks = sync.validation_pack(read_table(spark, folder, "wh_sales"), read_raw(spark, folder, "sales"))
    return sync.validation_rows(checks)


# ---------------------------------------------------------------------------
# Warehouse loads


def conform_float(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sales conformed to the float warehouse profile."""
    return warehouse.conform(_silver_plan(spark, folder, "sales"), "sales", "float")


def conform_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Silver sales conformed to the decimal warehouse profile."""
    return warehouse.conform(_silver_plan(spark, folder, "sales"), "sales", "decimal")


def sales_append_dedup(spark: SparkSession, folder: str, profile: str = "float") -> DataFrame:
    """Every landed sales load appended to warehouse sales, one row per sale_id."""
    prepare_session(spark)
    wh = warehouse.Warehouse(spark, run_folder(spark, "warehouse"), profile)
    with wh.load() as load:
        result = load.append_dedup(
            "sales", sync.sales_loads(read_raw(spark, folder, "sales")),
            initial=read_table(spark, folder, "wh_sales"),
        )
    return result


def warehouse_load_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed batch into warehouse sales, the newest on its own, and return the log.

    Only stored files whose rows a load changes are written anew.
    """
    prepare_session(spark)
    raw = read_raw(spark, folder, "sales")
    table = keyed_table.KeyedSales(spark, run_folder(spark, "keyed_sales"))
    table.create(read_table(spark, folder, "wh_sales"))
    newest = raw.select(F.max("batch_id")).first()[0]
    for part in (raw.where(F.col("batch_id") < newest), raw.where(F.col("batch_id") == newest)):
        table.load(sync.sales_loads(part), part.select("batch_id"))
    return table.log()


def batch_withdrawal(spark: SparkSession, folder: str, first_batch: int = 394, last_batch: int = 400) -> DataFrame:
    """Rebuild the sales tables without some faulty batches and list the branch-days that change."""
    prepare_session(spark)
    raw, existing = read_raw(spark, folder, "sales"), read_table(spark, folder, "wh_sales")
    root = run_folder(spark, "withdrawal")
    withdrawal.build_sales_tables(raw, existing, root)
    before = withdrawal.read_sales_tables(spark, root)["daily_sales"]
    whole = medallion.newest_run(spark, root)
    withdrawal.build_sales_tables(raw, existing, root, (first_batch, last_batch), whole)
    return withdrawal.changed_days(before, withdrawal.read_sales_tables(spark, root)["daily_sales"])


def daily_sales_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Gold daily totals recomputed over the deduplicated warehouse sales."""
    merged = sales_append_dedup(spark, folder)
    day = F.to_date("sale_date")
    result = gold.daily_totals(merged, day)
    return publish(result, run_folder(spark, "daily_sales_refresh"))


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace products, customers and inventory by the current batch."""
    prepare_session(spark)
    wh = warehouse.Warehouse(spark, run_folder(spark, "warehouse"))
    out = None
    with wh.load() as load:
        for d in sync.FULL_REFRESH_TABLES:
            stored = load.full_refresh(d, _silver(spark, folder, d))
            part = warehouse.render_rows(stored, d)
            out = part if out is None else out.unionByName(part)
    return out


def warehouse_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled sync of the landed tables into the warehouse, then validation."""
    prepare_session(spark)
    base = run_folder(spark, "sync")
    raw = {d: read_raw(spark, folder, d) for d in DATASETS}
    wh = warehouse.Warehouse(spark, f"{base}/warehouse")
    return sync.warehouse_sync(raw, read_table(spark, folder, "wh_sales"), wh, f"{base}/validation")


def decimal_warehouse_switch(spark: SparkSession, folder: str) -> DataFrame:
    """Sync into a new warehouse with exact money, carrying over the sales stored so far."""
    prepare_session(spark)
    base = run_folder(spark, "decimal_switch")
    raw = {d: read_raw(spark, folder, d) for d in DATASETS}
    wh = warehouse.Warehouse(spark, f"{base}/warehouse", "decimal")
    sync.warehouse_sync(raw, read_table(spark, folder, "wh_sales"), wh, f"{base}/validation")
    return wh.read("sales")


def warehouse_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create and fill the tables of both warehouse profiles; types, rows and nulls of every column."""
    prepare_session(spark)
    base, out = run_folder(spark, "initial_load"), None
    raw = {d: read_raw(spark, folder, d) for d in DATASETS}
    for profile in PROFILES:
        wh = warehouse.Warehouse(spark, f"{base}/{profile}/retail_data", profile)
        wh.create_tables()
        sync.warehouse_sync(raw, None, wh)
        part = warehouse.column_profile(wh).select(F.lit(profile).alias("profile"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Files, history and storage


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed file version with its row count."""
    prepare_session(spark)
    raws = {d: read_raw(spark, folder, d) for d in DATASETS}
    return history.file_manifest(read_table(spark, folder, "landed_files"), raws)


def raw_as_of(spark: SparkSession, folder: str, as_of_batch: int = 400) -> DataFrame:
    """Raw sales as they stood after landing batch ``as_of_batch``."""
    prepare_session(spark)
    return history.as_of(read_raw(spark, folder, "sales"), as_of_batch)


def latest_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, the file whose name sorts last and its row count."""
    prepare_session(spark)
    raws = {d: read_raw(spark, folder, d) for d in DATASETS}
    return history.latest_extract(read_table(spark, folder, "landed_files"), raws)


def retention_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Retention labels for every stored object version."""
    prepare_session(spark)
    return retention.retention_plan(read_table(spark, folder, "bucket_objects"))


def bronze_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four Bronze tables and return them as one."""
    prepare_session(spark)
    raws = {d: read_raw(spark, folder, d) for d in DATASETS}
    return medallion.bronze_snapshot(raws, run_folder(spark, "bronze"))


def medallion_build(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Whole transform run: ten tables written, their row counts returned.

    With ``tables``, a folder, the run replaces the tables that readers find there.
    """
    prepare_session(spark)
    raws = {d: read_raw(spark, folder, d) for d in DATASETS}
    return medallion.medallion_build(spark, raws, tables or run_folder(spark, "medallion"))


def stored_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality metrics of the tables that the last complete transform run left in ``folder``."""
    prepare_session(spark)
    return report.stored_report(spark, folder)


def published_tables_report(
    spark: SparkSession, folder: str, tables: str | None = None, batches: tuple[int | None, ...] = (400, None)
) -> DataFrame:
    """Publish the tables as of several landing batches, one run after the other at one
    place, and report from the stored tables after each run."""
    prepare_session(spark)
    root, out = tables or run_folder(spark, "tables"), None
    for run, batch in enumerate(batches, 1):
        raws = {d: read_raw(spark, folder, d) for d in DATASETS}
        if batch is not None:
            raws = {d: raw.where(F.col("batch_id") <= batch) for d, raw in raws.items()}
        medallion.medallion_build(spark, raws, root)
        part = report.stored_report(spark, root).select(F.lit(run).alias("run"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Streaming loads over the landed raw sales


def _stream_source(folder: str) -> str:
    return table_path(folder, "raw_sales")


def incremental_sales_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed sales into the warehouse sales table, starting from wh_sales."""
    prepare_session(spark)
    job = loads.IncrementalSalesSync(spark, run_folder(spark, "incremental_sales_sync"),
                                     initial=read_table(spark, folder, "wh_sales"))
    job.run(_stream_source(folder))
    return job.result()


def streaming_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Keep Gold daily sales current from the landing stream."""
    prepare_session(spark)
    job = loads.StreamingDailySales(spark, run_folder(spark, "streaming_daily_sales"))
    job.run(_stream_source(folder))
    return job.result()


def windowed_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly event-time sales per branch with a 48-hour lateness limit."""
    prepare_session(spark)
    job = loads.WindowedSalesStream(spark, run_folder(spark, "windowed_sales_stream"))
    job.run(_stream_source(folder))
    return job.result()


def batch_quality_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-landing-batch quality counters from the landing stream."""
    prepare_session(spark)
    job = loads.BatchQualityStream(spark, run_folder(spark, "batch_quality_stream"))
    job.run(_stream_source(folder))
    return job.result()


# ---------------------------------------------------------------------------
# External warehouse over JDBC

# An embedded in-memory database inside the Spark JVM: it opens no port and
# lives as long as the application. Pass the warehouse's own URL in production.
LOCAL_JDBC_URL = "jdbc:derby:memory:tillflow_warehouse;create=true"


def warehouse_jdbc_load(
    spark: SparkSession,
    folder: str,
    url: str = LOCAL_JDBC_URL,
    schema: str = "retail_data",
    properties: dict | None = None,
    profile: str = "float",
) -> DataFrame:
    """Send the four warehouse tables over JDBC, with the column types of ``profile``.

    products, customers and inventory are full-refreshed from Silver; sales is
    the append-dedup result over the existing warehouse sales. Tables keep
    their plain names inside ``schema``. Returns per table the row count and
    money total (sales_amount for sales, unit_price for products) that the
    destination itself computes.
    """
    prepare_session(spark)
    tables = {d: warehouse.conform(_silver(spark, folder, d), d, profile) for d in sync.FULL_REFRESH_TABLES}
    tables["sales"] = sales_append_dedup(spark, folder, profile)
    money = {"sales": "sales_amount", "products": "unit_price"}
    out = None
    for name, df in tables.items():
        target = f"{schema}.{name}"
        warehouse.write_jdbc(df, url, target, properties)
        totals = warehouse.jdbc_totals(spark, url, target, money.get(name), properties)
        part = totals.select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return publish(out, run_folder(spark, "jdbc_load"))


# ---------------------------------------------------------------------------
# Segments and forecasts


def stock_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stock changes between successive counts, split into sales and what they don't explain."""
    return stock_flow.stock_changes(read_raw(spark, folder, "inventory"), silver_sales_frame(spark, folder))


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Behavioural segments of all customers from spend, frequency, recency and baskets, with loyalty tiers."""
    return segments.customer_clusters(_silver_plan(spark, folder, "sales"), customers=customer_latest(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily unit forecasts per branch and product for the next two weeks."""
    inv = entities.inventory_latest(_silver_plan(spark, folder, "inventory"))
    return segments.demand_forecast(_silver(spark, folder, "sales"), inv)
