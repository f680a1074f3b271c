"""Warehouse loading: conforming to a profile, full refresh and append-dedup.

A warehouse here is a folder with one sub-folder per table. Every load
writes a complete new version of the table into its own folder; Spark's job
commit writes the ``_SUCCESS`` marker only after every task has committed, and
readers take the newest committed version. Publishing is therefore atomic: a
failed or half-written load is never read, and the earlier version stays in
place. Replacing a table that the same load reads from is safe for the same
reason: the old version is read while the new one is written elsewhere.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.schemas import PROFILES
from tillflow.sources.storage import child_folders, is_committed

SALES_KEY = "sale_id"
# Precedence after the load order when one key has several candidate rows.
SALES_PRECEDENCE = ("source_file", "sale_date")


def conform(df: DataFrame, table: str, profile: str = "float") -> DataFrame:
    """Bind columns by name to a warehouse table's schema and cast them.

    Extra source columns are dropped; a missing target column raises before
    anything is written. Instants become zone-less UTC wall-clock values.
    Casts are ANSI: a quantity outside the target range or money needing more
    integer digits than the profile allows fails the job instead of wrapping
    or turning into null. Decimal money is rounded half away from zero.
    """
    return df.select(*conformed_columns(df, table, profile))


def conformed_columns(df: DataFrame, table: str, profile: str = "float") -> list:
    """The target columns of ``table`` as cast expressions over ``df``'s columns."""
    schema: T.StructType = PROFILES[profile][table]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"batch for {table} lacks target columns {missing}")
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]


def append_dedup(
    existing: DataFrame,
    loads: DataFrame,
    key: str = SALES_KEY,
    load_order: str = "batch_id",
    keep_load: bool = False,
    key_ranges: int | None = None,
) -> DataFrame:
    """Append loads to a table, keeping one row per key by a fixed precedence.

    ``existing`` rows are older than every load unless they carry their own
    ``load_order`` column (null meaning older than any load). The winner for a
    key is the row of the newest load, then the greater source_file, then the
    later sale_date, then the remaining columns compared descending in column
    order (nulls last). The pick is a ``max`` over a struct, an aggregation
    with a map-side partial step, so a key repeated across many loads or lines
    is reduced before the shuffle. Loading everything at once or batch by
    batch, in any order, or replaying a load, gives the same table.
    ``keep_load`` keeps the winning row's ``load_order`` in the output. ``key_ranges`` deals the
    rows to so many ranges of the key, and the output comes in these.
    """
    columns = [c for c in existing.columns if c != load_order]
    own = F.col(load_order) if load_order in existing.columns else F.lit(None)
    old = existing.select(own.cast("long").alias("_load"), *columns)
    new = loads.select(F.col(load_order).cast("long").alias("_load"), *columns)
    precedence = ["_load", *[c for c in SALES_PRECEDENCE if c in columns]]
    rest = [c for c in columns if c not in precedence and c != key]
    both = old.unionByName(new)
    if key_ranges:
        both = both.repartitionByRange(key_ranges, key)
    winner = both.groupBy(key).agg(F.max(F.struct(*precedence, *rest)).alias("_w"))
    out = [F.col(key) if c == key else F.col(f"_w.{c}").alias(c) for c in columns]
    if keep_load:
        out.append(F.col("_w._load").alias(load_order))
    return winner.select(*out)


class Warehouse:
    """Warehouse tables under one root folder, loaded in atomic generations.

    A load writes every table it changes into a new generation folder and
    commits by writing the generation's manifest last. Readers take each
    table from the newest committed generation that holds it, so a load that
    fails part-way leaves all earlier tables current. New tables take the
    column types of ``profile``; later loads keep the types that a table has.
    """

    def __init__(self, spark: SparkSession, root: str, profile: str = "float"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.profile = profile

    def generations(self) -> list[str]:
        """Committed generation folders, oldest first."""
        return [g for g in child_folders(self.spark, self.root) if is_committed(self.spark, f"{g}/manifest")]

    def current_path(self, table: str) -> str | None:
        """Newest committed generation holding ``table``; checks newest first."""
        for g in reversed(child_folders(self.spark, self.root)):
            if is_committed(self.spark, f"{g}/manifest") and is_committed(self.spark, f"{g}/{table}"):
                return f"{g}/{table}"
        return None

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    def read(self, table: str) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"warehouse table {table} has no committed version")
        return self.spark.read.parquet(path)

    def profile_of(self, table: str) -> str:
        """The profile whose types the stored ``table`` has, or a new one will have."""
        if not self.exists(table):
            return self.profile
        stored = self.read(table).schema
        return next((name for name in PROFILES if _types(PROFILES[name][table]) == _types(stored)), self.profile)

    def load(self) -> "Load":
        """Start a load; use as a context manager so it commits only on success."""
        return Load(self)

    def create_tables(self, profile: str | None = None, tables=None) -> DataFrame:
        """Replace the warehouse tables by empty tables of a profile's schema."""
        profile = profile or self.profile
        with self.load() as load:
            for name in tables or PROFILES[profile]:
                load.put(name, self.spark.createDataFrame([], PROFILES[profile][name]), "create")
        return self.spark.read.parquet(f"{load.path}/manifest")


def _types(schema: T.StructType) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in schema.fields]


class Load:
    """One atomic warehouse load (a generation)."""

    def __init__(self, warehouse: Warehouse):
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        self.warehouse = warehouse
        self.path = f"{warehouse.root}/g{stamp}-{uuid.uuid4().hex[:8]}"
        self.tables: dict[str, str] = {}

    def __enter__(self) -> "Load":
        return self

    def __exit__(self, exc_type, exc, tb) -> None:
        if exc_type is None:
            self.commit()

    def put(self, table: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Stage a complete new version of ``table`` in this load."""
        path = f"{self.path}/{table}"
        df.write.mode("errorifexists").parquet(path)
        self.tables[table] = mode
        return self.warehouse.spark.read.parquet(path)

    def full_refresh(self, table: str, batch: DataFrame) -> DataFrame:
        """Replace a table by the batch: rows missing from the batch disappear."""
        return self.put(table, conform(batch, table, self.warehouse.profile_of(table)), "overwrite")

    def append_dedup(self, table: str, loads: DataFrame, key: str = SALES_KEY,
                     load_order: str = "batch_id", initial: DataFrame | None = None) -> DataFrame:
        """Merge loads into the table's current version.

        When the warehouse has no version of the table yet, ``initial`` (an
        earlier copy of the table, conformed here) is the starting point, or
        an empty table. The stored table keeps the warehouse columns only, so
        its rows count as older than any load: apply loads in ascending order,
        as the scheduled sync does (replaying the latest load changes nothing).
        """
        profile = self.warehouse.profile_of(table)
        conformed = loads.select(*conformed_columns(loads, table, profile), F.col(load_order))
        if self.warehouse.exists(table):
            existing = self.warehouse.read(table)
        elif initial is not None:
            existing = conform(initial, table, profile)
        else:
            schema = conformed.drop(load_order).schema
            existing = self.warehouse.spark.createDataFrame([], schema)
        merged = append_dedup(existing, conformed, key, load_order)
        return self.put(table, merged, "append_dedup")

    def commit(self) -> DataFrame:
        """Write the manifest (table, load mode, rows); the load becomes current."""
        spark = self.warehouse.spark
        parts = [
            spark.read.parquet(f"{self.path}/{t}")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(t).alias("table_name"), F.lit(m).alias("load_mode"), "row_count")
            for t, m in self.tables.items()
        ]
        manifest = parts[0]
        for p in parts[1:]:
            manifest = manifest.unionByName(p)
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/manifest")
        return spark.read.parquet(f"{self.path}/manifest")


def column_profile(warehouse: Warehouse) -> DataFrame:
    """One row per column of the stored tables: table_name, column_name, position (from 1),
    data_type as stored, row_count of the table and null_count of the column."""
    out = None
    for table in PROFILES[warehouse.profile]:
        stored = warehouse.read(table)
        counts = stored.agg(
            F.count(F.lit(1)).alias("row_count"), *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in stored.columns]
        )
        columns = [
            F.struct(
                F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"), F.col("row_count").alias("row_count"),
                F.col(f"null_{f.name}").alias("null_count"),
            )
            for i, f in enumerate(stored.schema.fields, 1)
        ]
        part = counts.select(F.inline(F.array(*columns)))
        out = part if out is None else out.unionByName(part)
    return out


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10000) -> None:
    """Replace a destination table over JDBC (no table-name prefix)."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("overwrite").jdbc(url, table, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def jdbc_totals(spark: SparkSession, url: str, table: str, amount: str | None = None, properties: dict | None = None) -> DataFrame:
    """row_count of a destination table and amount_total of its column ``amount``.

    The database computes both, so one row comes back however large the table is.
    """
    dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    total = f", SUM({dialect.quoteIdentifier(amount)}) AS amount_total" if amount else ""
    found = read_jdbc(spark, url, f"(SELECT COUNT(*) AS row_count{total} FROM {table}) totals", properties)
    return found.select(
        F.col("row_count").cast("long").alias("row_count"),
        (F.col("amount_total") if amount else F.lit(None)).cast("double").alias("amount_total"),
    )


def render_rows(df: DataFrame, table: str) -> DataFrame:
    """Each row as a map from column name to text (instants ISO with 'T')."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            text = F.regexp_replace(c.cast("string"), " ", "T")
        else:
            text = c.cast("string")
        parts += [F.lit(f.name), text]
    return df.select(F.lit(table).alias("table_name"), F.create_map(*parts).alias("row"))


# DuckDB statements stating the conformed tables and the append-dedup result,
# used as independent checks. Bodies read the Silver tables
# (``silver.SILVER_CTES_SQL``); ``all_loads`` is every landed sales row cleaned.
CONFORM_FLOAT_BODY_SQL = """
SELECT sale_id, CAST(sale_date AS TIMESTAMP) AS sale_date, branch_id, product_id, customer_id,
       CAST(quantity AS INTEGER) AS quantity, unit_price, sales_amount, payment_method, source_file
FROM silver_sales
"""

CONFORM_DECIMAL_BODY_SQL = """
SELECT sale_id, CAST(sale_date AS TIMESTAMP) AS sale_date, branch_id, product_id, customer_id,
       CAST(quantity AS DECIMAL(10,0)) AS quantity, CAST(unit_price AS DECIMAL(12,2)) AS unit_price,
       CAST(sales_amount AS DECIMAL(12,2)) AS sales_amount, payment_method, source_file
FROM silver_sales
"""

SALES_APPEND_DEDUP_BODY_SQL = """
, merged AS (
  SELECT * FROM (
    SELECT NULL::BIGINT AS load, sale_id, sale_date, branch_id, product_id, customer_id, quantity,
           unit_price, sales_amount, payment_method, source_file FROM wh_sales
    UNION ALL
    SELECT batch_id, sale_id, CAST(sale_date AS TIMESTAMP), branch_id, product_id, customer_id,
           CAST(quantity AS INTEGER), unit_price, sales_amount, payment_method, source_file FROM all_loads)
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY load DESC NULLS LAST, source_file DESC NULLS LAST,
    sale_date DESC NULLS LAST, branch_id DESC NULLS LAST, product_id DESC NULLS LAST,
    customer_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
    sales_amount DESC NULLS LAST, payment_method DESC NULLS LAST) = 1)
"""

SALES_APPEND_DEDUP_SELECT_SQL = """
SELECT sale_id, sale_date, branch_id, product_id, customer_id, quantity, unit_price, sales_amount,
       payment_method, source_file FROM merged
"""

SALES_DECIMAL_SELECT_SQL = """
SELECT sale_id, sale_date, branch_id, product_id, customer_id, CAST(quantity AS DECIMAL(10,0)) AS quantity,
       unit_price, sales_amount, payment_method, source_file FROM merged
"""

DAILY_SALES_REFRESH_SELECT_SQL = """
SELECT CAST(sale_date AS DATE) AS sale_day, branch_id,
       CAST(SUM(CAST(sales_amount AS DECIMAL(18,4))) AS DOUBLE) AS total_sales_amount,
       CAST(SUM(quantity) AS BIGINT) AS total_units_sold, count(DISTINCT sale_id) AS transaction_count
FROM merged WHERE sale_date IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1, 2
"""

JDBC_LOAD_SELECT_SQL = """
SELECT 'products' AS table_name, count(*) AS row_count, SUM(unit_price) AS amount_total FROM silver_products
UNION ALL SELECT 'customers', count(*), CAST(NULL AS DOUBLE) FROM silver_customers
UNION ALL SELECT 'inventory', count(*), CAST(NULL AS DOUBLE) FROM silver_inventory
UNION ALL SELECT 'sales', count(*), SUM(sales_amount) FROM merged
"""


def with_merged_sales(silver_ctes: str, all_loads: str) -> str:
    """Prefix giving a statement the Silver tables and the append-dedup result ``merged``."""
    return silver_ctes + f", all_loads AS ({all_loads})" + SALES_APPEND_DEDUP_BODY_SQL


def decimal_sales_sql(silver_ctes: str, all_loads: str) -> str:
    """Statement of the append-dedup result when every row first gets two-decimal money."""
    money = "* REPLACE (CAST(unit_price AS DECIMAL(12,2)) AS unit_price, CAST(sales_amount AS DECIMAL(12,2)) AS sales_amount)"
    return (
        f"{silver_ctes}, wh_sales AS (SELECT {money} FROM main.wh_sales), all_loads AS (SELECT {money} FROM ({all_loads}))"
        + SALES_APPEND_DEDUP_BODY_SQL + SALES_DECIMAL_SELECT_SQL
    )


def initial_load_sql(silver_ctes: str, all_loads: str) -> str:
    """Statement of the columns, types, rows and nulls of both profiles after a first load."""
    parts = []
    for profile, tables in PROFILES.items():
        for table, schema in tables.items():
            source = "(SELECT * FROM merged)" if table == "sales" else f"silver_{table}"
            parts += [
                f"SELECT '{profile}' AS profile, '{table}' AS table_name, '{f.name}' AS column_name, {i} AS position, "
                f"'{f.dataType.simpleString()}' AS data_type, count(*) AS row_count, count(*) - count({f.name}) AS null_count FROM {source}"
                for i, f in enumerate(schema.fields, 1)
            ]
    nothing = ", wh_sales AS (SELECT * FROM main.wh_sales WHERE false)"
    return with_merged_sales(silver_ctes + nothing, all_loads) + "\nUNION ALL\n".join(parts)


def _render_sql(table: str, columns) -> str:
    parts = []
    for f in columns:
        c = f.name
        if isinstance(f.dataType, T.TimestampNTZType):
            v = f"replace(CAST(CAST({c} AS TIMESTAMP) AS VARCHAR), ' ', 'T')"
        elif isinstance(f.dataType, T.IntegerType):
            v = f"CAST(CAST({c} AS INTEGER) AS VARCHAR)"
        elif isinstance(f.dataType, T.DoubleType):
            v = f"CAST({c} AS VARCHAR)"
        else:
            v = c
        parts.append((c, v))
    keys = ", ".join(f"'{c}'" for c, _ in parts)
    vals = ", ".join(v for _, v in parts)
    return f"SELECT '{table}' AS table_name, MAP([{keys}], [{vals}]) AS row FROM silver_{table}"


def full_refresh_body_sql() -> str:
    """DuckDB statement of the full-refresh result over the Silver tables, as rendered text."""
    return "\nUNION ALL\n".join(
        _render_sql(t, FLOAT_PROFILE_FIELDS[t]) for t in ("products", "customers", "inventory")
    )


FLOAT_PROFILE_FIELDS = {name: schema.fields for name, schema in PROFILES["float"].items()}
