"""Silver layer: typed, normalised tables built from landed text.

Each cleaner takes landed rows (all text, lineage columns included) and
returns the Silver table of that dataset. They are narrow projections: no
shuffle, one pass, all inside whole-stage code generation. Values that do not
parse fail the job (ANSI casts) rather than becoming null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import (
    null_tokens_to_null,
    strip,
    title_case,
    to_instant,
    to_money,
    to_whole,
)
from tillflow.schemas import DATA_COLUMNS
from tillflow.sources.history import current_versions

# A sale without any of these is dropped from Silver.
REQUIRED_SALES_COLUMNS = ("sale_id", "product_id", "customer_id", "sales_amount")

LONG_MIN = -(2**63)


def map_null_tokens(raw: DataFrame, dataset: str) -> DataFrame:
    """Null every data field that is exactly a missing-value marker."""
    data = DATA_COLUMNS[dataset]
    return raw.select(
        *[null_tokens_to_null(F.col(c)).alias(c) if c in data else F.col(c) for c in raw.columns]
    )


def _lineage(df: DataFrame) -> list:
    return [c for c in ("source_file", "batch_id") if c in df.columns]


def clean_sales(bronze: DataFrame, required=REQUIRED_SALES_COLUMNS) -> DataFrame:
    """Type and normalise sales, then drop rows lacking a required field.

    sale_date to a UTC instant; quantity truncated toward zero with null as 0;
    money to double; payment_method stripped and lower-cased. Identifiers and
    branch_id are kept exactly as landed.
    """
    df = map_null_tokens(bronze, "sales")
    typed = df.select(
        "sale_id",
        to_instant(F.col("sale_date")).alias("sale_date"),
        "branch_id",
        "product_id",
        "customer_id",
        to_whole(F.col("quantity")).alias("quantity"),
        to_money(F.col("unit_price")).alias("unit_price"),
        to_money(F.col("sales_amount")).alias("sales_amount"),
        F.lower(strip(F.col("payment_method"))).alias("payment_method"),
        *_lineage(df),
    )
    # Every row's values are parsed before the required-field test, so a bad
    # value in a row that is about to be dropped still fails the job.
    parsed = F.xxhash64("sale_date", "quantity", "unit_price", "sales_amount") >= F.lit(LONG_MIN)
    present = [F.col(c).isNotNull() for c in required]
    keep = parsed
    for p in present:
        keep = keep & p
    return typed.where(keep)


def clean_products(bronze: DataFrame) -> DataFrame:
    """Strip names, title-case categories, type prices and update times."""
    df = map_null_tokens(bronze, "products")
    return df.select(
        "product_id",
        strip(F.col("product_name")).alias("product_name"),
        title_case(strip(F.col("category"))).alias("category"),
        to_money(F.col("unit_price")).alias("unit_price"),
        "currency",
        "branch_id",
        to_instant(F.col("last_updated")).alias("last_updated"),
        *_lineage(df),
    )


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Normalise email; title-case loyalty_tier without stripping it.

    Phone numbers stay text so a leading ``+`` or ``00`` survives.
    """
    df = map_null_tokens(bronze, "customers")
    return df.select(
        "customer_id",
        "first_name",
        "last_name",
        F.lower(strip(F.col("email"))).alias("email"),
        "phone",
        title_case(F.col("loyalty_tier")).alias("loyalty_tier"),
        "branch_id",
        to_instant(F.col("created_at")).alias("created_at"),
        *_lineage(df),
    )


def clean_inventory(bronze: DataFrame) -> DataFrame:
    """Type stock counts (null as 0), normalise the stock label, type times."""
    df = map_null_tokens(bronze, "inventory")
    return df.select(
        "inventory_id",
        "branch_id",
        "product_id",
        to_whole(F.col("on_hand_quantity")).alias("on_hand_quantity"),
        to_whole(F.col("reorder_level")).alias("reorder_level"),
        F.lower(strip(F.col("stock_status"))).alias("stock_status"),
        to_instant(F.col("updated_at")).alias("updated_at"),
        *_lineage(df),
    )


CLEANERS = {
    "sales": clean_sales,
    "products": clean_products,
    "customers": clean_customers,
    "inventory": clean_inventory,
}


def latest_counts(raw_inventory: DataFrame) -> DataFrame:
    """Rows of each item's newest batch within a count file.

    A count file lands in pieces, so a later batch adds to it and replaces only the items that
    it holds itself. Rows without an inventory_id replace nothing and all stay.
    """
    item = null_tokens_to_null(F.col("inventory_id"))
    # Rows without an item are dealt by their content, or they would all meet in one task.
    loose = F.when(item.isNull(), F.xxhash64("batch_id", "branch_id", "product_id", "on_hand_quantity", "updated_at"))
    newest = F.max("batch_id").over(Window.partitionBy("source_file", item, loose))
    return raw_inventory.withColumn("newest", newest).where(item.isNull() | (F.col("batch_id") == F.col("newest"))).drop("newest")


def silver_from_raw(raw: DataFrame, dataset: str) -> DataFrame:
    """Silver table of a dataset from its raw history: current rows, cleaned.

    Current are the newest version of every file, and for inventory the newest count of every item in a file.
    """
    current = latest_counts(raw) if dataset == "inventory" else current_versions(raw)
    return CLEANERS[dataset](current.drop("landed_at"))


# DuckDB statements that state each Silver table over the raw tables, used as
# independent checks of the cleaners above.
def _sql_tokens() -> str:
    from tillflow.functions import NULL_TOKENS

    return ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


_WS = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def sql_null(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_sql_tokens()}) THEN NULL ELSE {c} END)"


def sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def sql_title(c: str) -> str:
    runs = r"regexp_extract_all(" + c + r", '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')"
    return f"array_to_string(list_transform({runs}, lambda r: upper(r[1]) || lower(r[2:])), '')"


def sql_instant(c: str) -> str:
    zoned = f"(CASE WHEN regexp_matches({c}, '(Z|[+-][0-9][0-9]:[0-9][0-9])$') THEN {c} ELSE {c} || '+00:00' END)"
    return f"(CAST({zoned} AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"


def sql_whole(c: str) -> str:
    return f"CAST(trunc(COALESCE(CAST({c} AS DOUBLE), 0)) AS BIGINT)"


def sql_current(table: str) -> str:
    return (
        f"(SELECT * FROM {table} WHERE (source_file, batch_id) IN "
        f"(SELECT (source_file, max(batch_id)) FROM {table} GROUP BY source_file))"
    )


def silver_sales_sql(source: str) -> str:
    """Silver sales cleaning over ``source`` (a table or subquery of raw rows)."""
    return f"""
SELECT * FROM (
  SELECT {sql_null('sale_id')} AS sale_id,
         {sql_instant(sql_null('sale_date'))} AS sale_date,
         {sql_null('branch_id')} AS branch_id,
         {sql_null('product_id')} AS product_id,
         {sql_null('customer_id')} AS customer_id,
         {sql_whole(sql_null('quantity'))} AS quantity,
         CAST({sql_null('unit_price')} AS DOUBLE) AS unit_price,
         CAST({sql_null('sales_amount')} AS DOUBLE) AS sales_amount,
         lower({sql_strip(sql_null('payment_method'))}) AS payment_method,
         source_file, batch_id
  FROM {source}
) s
WHERE sale_id IS NOT NULL AND product_id IS NOT NULL AND customer_id IS NOT NULL
  AND sales_amount IS NOT NULL
"""


SILVER_SALES_SQL = silver_sales_sql(sql_current("raw_sales"))

# Every landed sales row, all file versions, cleaned as for Silver.
ALL_SALES_LOADS_SQL = silver_sales_sql("raw_sales")

SILVER_PRODUCTS_SQL = f"""
SELECT {sql_null('product_id')} AS product_id,
       {sql_strip(sql_null('product_name'))} AS product_name,
       {sql_title(sql_strip(sql_null('category')))} AS category,
       CAST({sql_null('unit_price')} AS DOUBLE) AS unit_price,
       {sql_null('currency')} AS currency,
       {sql_null('branch_id')} AS branch_id,
       {sql_instant(sql_null('last_updated'))} AS last_updated,
       source_file, batch_id
FROM {sql_current('raw_products')}
"""

SILVER_CUSTOMERS_SQL = f"""
SELECT {sql_null('customer_id')} AS customer_id,
       {sql_null('first_name')} AS first_name,
       {sql_null('last_name')} AS last_name,
       lower({sql_strip(sql_null('email'))}) AS email,
       {sql_null('phone')} AS phone,
       {sql_title(sql_null('loyalty_tier'))} AS loyalty_tier,
       {sql_null('branch_id')} AS branch_id,
       {sql_instant(sql_null('created_at'))} AS created_at,
       source_file, batch_id
FROM {sql_current('raw_customers')}
"""

SILVER_INVENTORY_SQL = f"""
SELECT {sql_null('inventory_id')} AS inventory_id,
       {sql_null('branch_id')} AS branch_id,
       {sql_null('product_id')} AS product_id,
       {sql_whole(sql_null('on_hand_quantity'))} AS on_hand_quantity,
       {sql_whole(sql_null('reorder_level'))} AS reorder_level,
       lower({sql_strip(sql_null('stock_status'))}) AS stock_status,
       {sql_instant(sql_null('updated_at'))} AS updated_at,
       source_file, batch_id
FROM (SELECT * FROM raw_inventory QUALIFY {sql_null('inventory_id')} IS NULL
      OR batch_id = max(batch_id) OVER (PARTITION BY source_file, {sql_null('inventory_id')})) landed
"""

# Prefix that makes the four Silver tables available to a statement by name.
SILVER_CTES_SQL = f"""WITH silver_sales AS ({SILVER_SALES_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_inventory AS ({SILVER_INVENTORY_SQL})"""
