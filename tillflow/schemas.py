"""Column layouts of the four datasets and of both warehouse profiles."""

from __future__ import annotations

from pyspark.sql import types as T

DATASETS = ("sales", "products", "customers", "inventory")

# Data columns of each extract, in file order; every one is text when landed.
DATA_COLUMNS = {
    "sales": (
        "sale_id", "sale_date", "branch_id", "product_id", "customer_id",
        "quantity", "unit_price", "sales_amount", "payment_method",
    ),
    "products": (
        "product_id", "product_name", "category", "unit_price", "currency",
        "branch_id", "last_updated",
    ),
    "customers": (
        "customer_id", "first_name", "last_name", "email", "phone",
        "loyalty_tier", "branch_id", "created_at",
    ),
    "inventory": (
        "inventory_id", "branch_id", "product_id", "on_hand_quantity",
        "reorder_level", "stock_status", "updated_at",
    ),
}

# Lineage columns carried by every landed row.
LINEAGE_COLUMNS = ("source_file", "batch_id", "landed_at")

RAW_TABLES = {d: f"raw_{d}" for d in DATASETS}


def raw_schema(dataset: str) -> T.StructType:
    """Schema of a landed raw table: text data columns plus lineage."""
    fields = [T.StructField(c, T.StringType()) for c in DATA_COLUMNS[dataset]]
    fields += [
        T.StructField("source_file", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    return T.StructType(fields)


def _struct(pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


S, D, L, TS, NTZ = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType(), T.TimestampNTZType()
I = T.IntegerType()

# Warehouse tables, float profile: double money, 32-bit quantities, zone-less UTC instants.
FLOAT_PROFILE = {
    "products": _struct([
        ("product_id", S), ("product_name", S), ("category", S), ("unit_price", D),
        ("currency", S), ("branch_id", S), ("last_updated", NTZ), ("source_file", S),
    ]),
    "customers": _struct([
        ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
        ("loyalty_tier", S), ("branch_id", S), ("created_at", NTZ), ("source_file", S),
    ]),
    "sales": _struct([
        ("sale_id", S), ("sale_date", NTZ), ("branch_id", S), ("product_id", S),
        ("customer_id", S), ("quantity", I), ("unit_price", D), ("sales_amount", D),
        ("payment_method", S), ("source_file", S),
    ]),
    "inventory": _struct([
        ("inventory_id", S), ("branch_id", S), ("product_id", S), ("on_hand_quantity", I),
        ("reorder_level", I), ("stock_status", S), ("updated_at", NTZ), ("source_file", S),
    ]),
}

MONEY = T.DecimalType(12, 2)
WHOLE = T.DecimalType(10, 0)

# Warehouse tables, decimal profile: two-decimal money and ten-digit quantities.
DECIMAL_PROFILE = {
    name: T.StructType([
        T.StructField(
            f.name,
            MONEY if isinstance(f.dataType, T.DoubleType)
            else WHOLE if isinstance(f.dataType, T.IntegerType)
            else f.dataType,
        )
        for f in schema.fields
    ])
    for name, schema in FLOAT_PROFILE.items()
}

PROFILES = {"float": FLOAT_PROFILE, "decimal": DECIMAL_PROFILE}
