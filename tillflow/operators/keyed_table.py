"""A warehouse table that a load changes in part: only files with changed rows are written anew.

The table is cut into ranges of its key, one file each. A small index lists every file with
the lowest key that belongs to it; the next file's lowest key ends the range. A load reads the
files whose ranges its keys fall into and writes their merged rows, shuffled once, as new files.
These replace the old files in which a row changes; all others stay in place. The new index is written last and makes the load visible as a whole;
files that it no longer lists stay stored for readers of earlier states.
"""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.warehouse import SALES_KEY, SALES_PRECEDENCE, append_dedup, conform, conformed_columns
from tillflow.sources.sinks import publish
from tillflow.sources.storage import newest_committed

LOG_SCHEMA = (
    "batch_id long, loaded_rows long, new_sales long, corrected_sales long, unchanged_sales long, table_rows long"
)
# What the load that wrote a file did to each sale: whether its row changed, and one entry per batch.
LOAD_COLUMNS = ("changed", "steps")


class KeyedSales:
    """Warehouse sales in one row per sale_id, with a log of what every load changed."""

    def __init__(self, spark: SparkSession, root: str, profile: str = "float", rows_per_file: int = 2_000_000):
        self.spark, self.root, self.profile, self.rows_per_file = spark, root.rstrip("/"), profile, rows_per_file

    def _state(self, part: str) -> DataFrame | None:
        """The index or log as of the last complete load."""
        newest = newest_committed(self.spark, f"{self.root}/index")
        if newest is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{part}/{newest.rsplit('/', 1)[-1]}")

    def exists(self) -> bool:
        return newest_committed(self.spark, f"{self.root}/index") is not None

    def files(self) -> list[tuple[str, str, int]]:
        """Path, lowest key and rows of every current file, by key."""
        index = self._state("index")
        return [] if index is None else [tuple(r) for r in index.orderBy("low").select("path", "low", "rows").collect()]

    def log(self) -> DataFrame:
        """One row per loaded batch: rows, new, corrected and unchanged sales, and the table's rows after it."""
        found = self._state("log")
        return self.spark.createDataFrame([], LOG_SCHEMA) if found is None else found

    def read(self) -> DataFrame:
        """The table as of the last complete load."""
        paths = [path for path, _, _ in self.files()]
        if not paths:
            raise FileNotFoundError(f"no complete load under {self.root}")
        return self.spark.read.parquet(*paths).drop(*LOAD_COLUMNS)

    def create(self, existing: DataFrame, cleaned: DataFrame | None = None) -> None:
        """Start the table from ``existing`` sales, brought to one row per sale_id (null is one value).

        ``cleaned`` sales are merged into them at once; rows then keep their batch_id (null for
        existing ones), so that ``merge`` can follow.
        """
        rows, keep = conform(existing, "sales", self.profile), cleaned is not None
        if keep:
            loads = publish(self._conformed(cleaned), self._new("loads"))
        else:
            loads = rows.where("false").withColumn("batch_id", F.lit(None).cast("long"))
        parts = self._parts(existing.count() + (loads.count() if keep else 0))
        merged = append_dedup(rows, loads, keep_load=keep, key_ranges=parts)
        self._commit(self._write(merged.withColumn("range", F.lit(0))), {}, None)

    def _conformed(self, cleaned: DataFrame) -> DataFrame:
        return cleaned.select(*conformed_columns(cleaned, "sales", self.profile), "batch_id")

    def load(self, cleaned: DataFrame, batches: DataFrame | None = None) -> DataFrame:
        """Merge the batches of ``cleaned`` sales, in the order of batch_id, and return the log.

        Precedence is that of ``warehouse.append_dedup``. Several batches may come at once: they
        give the same table and the same log as one by one. ``batches`` (batch_id) lists those to
        log, also without any cleaned row. A batch that the log already has is not loaded again.
        """
        files = self.files()
        listed = (cleaned if batches is None else batches).select("batch_id").distinct()
        due = publish(listed.join(self.log(), "batch_id", "left_anti"), self._new("due"))
        conformed = self._conformed(cleaned).join(F.broadcast(due), "batch_id", "left_semi")
        columns = [c for c in conformed.columns if c != "batch_id"]
        order = [*SALES_PRECEDENCE, *[c for c in columns if c not in (SALES_KEY, *SALES_PRECEDENCE)]]
        versions, _ = self._versions(conformed, files, order)
        # Rows are dealt by key range once; counting, comparing and writing all happen there.
        winners = versions.groupBy("range", SALES_KEY, "batch_id").agg(F.max("row").alias("row"), F.count_if(~F.col("stored")).alias("rows"))
        by_sale = Window.partitionBy("range", SALES_KEY).orderBy(F.asc_nulls_first("batch_id"))
        whole = by_sale.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        steps = winners.select(
            "*", F.lag("row").over(by_sale).alias("before"), F.lead("row").over(by_sale).isNull().alias("final"),
            F.when(F.first("batch_id").over(whole).isNull(), F.first("row").over(whole)).alias("at_first"),
        )
        step = F.struct(
            "batch_id", "rows", F.col("before").isNull().alias("new"), F.col("row").eqNullSafe(F.col("before")).alias("same")
        )
        sales = steps.withColumns({
            "changed": ~F.col("row").eqNullSafe(F.col("at_first")), "steps": F.collect_list(step).over(whole),
        }).where("final")
        written = self._write(sales.select(SALES_KEY, "row.*", "range", *LOAD_COLUMNS).select(*columns, "range", *LOAD_COLUMNS))
        counts = self._counts(written.select(F.inline("steps")), due, sum(n for _, _, n in files))
        self._replace(written, files, self.log().unionByName(counts))
        return self.log()

    def merge(self, cleaned: DataFrame) -> None:
        """Merge ``cleaned`` sales whose batches come in any order, in parts or again.

        The table must have been created with loads, so that its rows have their batch_id.
        Nothing is logged, and rows that are stored already change no file.
        """
        files, conformed = self.files(), self._conformed(cleaned)
        names = conformed.columns
        order = ["batch_id", *SALES_PRECEDENCE, *[c for c in names if c not in ("batch_id", SALES_KEY, *SALES_PRECEDENCE)]]
        versions, reached = self._versions(conformed, files, order)
        if not reached:
            return
        winners = versions.groupBy("range", SALES_KEY).agg(
            F.max("row").alias("row"), F.max(F.when(F.col("stored"), F.col("row"))).alias("before")
        )
        changed = (~F.col("row").eqNullSafe(F.col("before"))).alias("changed")
        written = self._write(winners.select(SALES_KEY, "row.*", "range", changed).select(*names, "range", "changed"))
        self._replace(written, files, None)

    def _versions(self, conformed: DataFrame, files: list[tuple[str, str, int]], order: list[str]) -> tuple[DataFrame, set[int]]:
        """Loaded rows and the stored rows of the files they reach, dealt by key range; and the numbers of these files.

        All columns but the key are in ``row``, in the given order, and ``stored`` tells the two kinds apart.
        """
        key_range = self._range_of(F.col(SALES_KEY), files).alias("range")
        loads = publish(conformed.select("*", key_range), self._new("loads"))
        found = {r["range"]: r["count"] for r in loads.groupBy("range").count().collect()}
        versions = loads.select(SALES_KEY, "range", "batch_id", F.struct(*order).alias("row"), F.lit(False).alias("stored"))
        near = [entry for i, entry in enumerate(files) if i in found]
        if near:
            stored = self.spark.read.parquet(*[path for path, _, _ in near])
            versions = versions.unionByName(stored.select(
                SALES_KEY, key_range, F.lit(None).cast("long").alias("batch_id"), F.struct(*order).alias("row"), F.lit(True).alias("stored")
            ))
        parts = self._parts(sum(found.values()) + sum(rows for _, _, rows in near))
        return versions.repartitionByRange(parts, "range", SALES_KEY), set(found)

    def _parts(self, rows: int) -> int:
        return max(1, -(-rows // self.rows_per_file))

    def _counts(self, steps: DataFrame, due: DataFrame, before: int) -> DataFrame:
        counts = steps.where("batch_id IS NOT NULL").groupBy("batch_id").agg(
            F.sum("rows").alias("loaded_rows"), F.count_if("new").alias("new_sales"),
            F.count_if(~F.col("new") & ~F.col("same")).alias("corrected_sales"), F.count_if("same").alias("unchanged_sales"),
        )
        names = ("loaded_rows", "new_sales", "corrected_sales", "unchanged_sales")
        filled = due.join(counts, "batch_id", "left").select("batch_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names])
        # One row per batch: few enough for one task.
        grown = F.sum("new_sales").over(Window.orderBy("batch_id")) + F.lit(before)
        return filled.withColumn("table_rows", grown.cast("long"))

    def _range_of(self, key: Column, files: list[tuple[str, str, int]]) -> Column:
        """Number of the file whose range holds ``key``; a null key lies before all others."""
        lows = np.array([low for _, low, _ in files], object)
        if len(lows) < 2:
            return F.lit(0)

        @F.pandas_udf("int")
        def find(keys: pd.Series) -> pd.Series:
            return pd.Series(np.maximum(np.searchsorted(lows, keys.fillna("").to_numpy(object), "right") - 1, 0).astype("int32"))

        return find(key)

    def _new(self, part: str) -> str:
        return f"{self.root}/work/{part}-{uuid.uuid4().hex}"

    def _write(self, rows: DataFrame) -> DataFrame:
        """Store ``rows``, dealt by key range already, as files that no index lists yet.

        Folders by range keep a file within its range; a range that has grown becomes several files.
        """
        path = f"{self.root}/data/{self._stamp()}"
        rows.sortWithinPartitions("range", SALES_KEY).write.mode("errorifexists").partitionBy("range").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _replace(self, written: DataFrame, files: list[tuple[str, str, int]], log: DataFrame | None) -> None:
        """Put the ranges of ``written`` with changed rows in place of their old files; all others stay."""
        rewritten = {r[0] for r in written.where("changed").select("range").distinct().collect()}
        if rewritten or log is not None:
            kept = {i: entry for i, entry in enumerate(files) if i not in rewritten}
            self._commit(written.where(F.col("range").isin(rewritten)) if rewritten else None, kept, self.log() if log is None else log)

    def _commit(self, written: DataFrame | None, kept: dict[int, tuple[str, str, int]], log: DataFrame | None) -> None:
        """Store the log, then the index of the ``kept`` and the newly written files, which makes both current."""
        stamp = self._stamp()
        index = self.spark.createDataFrame(list(kept.values()), "path string, low string, rows long")
        if written is not None:
            by_file = written.groupBy(F.col("_metadata.file_path").alias("path"))
            index = index.unionByName(by_file.agg(F.min(F.coalesce(SALES_KEY, F.lit(""))).alias("low"), F.count("*").alias("rows")))
        (log if log is not None else self.spark.createDataFrame([], LOG_SCHEMA)).write.parquet(f"{self.root}/log/{stamp}")
        index.coalesce(1).write.parquet(f"{self.root}/index/{stamp}")

    def _stamp(self) -> str:
        return f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


# DuckDB statement of the log over every landed sales row, cleaned (``all_loads``), and ``wh_sales``.
LOAD_LOG_BODY_SQL = """
, versions AS (
  SELECT batch_id, sale_id, {row} AS r, count(*) OVER (PARTITION BY sale_id, batch_id) AS lines FROM (
    SELECT NULL::BIGINT AS batch_id, sale_id, sale_date, branch_id, product_id, customer_id, quantity, unit_price,
           sales_amount, payment_method, source_file FROM wh_sales
    UNION ALL SELECT batch_id, sale_id, CAST(sale_date AS TIMESTAMP), branch_id, product_id, customer_id,
           CAST(quantity AS INTEGER), unit_price, sales_amount, payment_method, source_file FROM all_loads)
  QUALIFY row_number() OVER (PARTITION BY sale_id, batch_id ORDER BY source_file DESC NULLS LAST, sale_date DESC NULLS LAST,
    branch_id DESC NULLS LAST, product_id DESC NULLS LAST, customer_id DESC NULLS LAST, quantity DESC NULLS LAST,
    unit_price DESC NULLS LAST, sales_amount DESC NULLS LAST, payment_method DESC NULLS LAST) = 1),
steps AS (
  SELECT *, row_number() OVER w AS nth, lag(r) OVER w AS before FROM versions WINDOW w AS (PARTITION BY sale_id ORDER BY batch_id NULLS FIRST)),
counts AS (
  SELECT b.batch_id, COALESCE(SUM(lines), 0) AS loaded_rows, count(*) FILTER (nth = 1) AS new_sales,
         count(*) FILTER (nth > 1 AND r IS DISTINCT FROM before) AS corrected_sales,
         count(*) FILTER (nth > 1 AND r IS NOT DISTINCT FROM before) AS unchanged_sales
  FROM (SELECT DISTINCT batch_id FROM raw_sales) b LEFT JOIN steps s ON s.batch_id = b.batch_id GROUP BY 1)
SELECT batch_id, CAST(loaded_rows AS BIGINT), new_sales, corrected_sales, unchanged_sales,
       CAST((SELECT count(*) FROM versions WHERE batch_id IS NULL) + SUM(new_sales) OVER (ORDER BY batch_id) AS BIGINT) AS table_rows
FROM counts
"""


def load_log_sql(silver_ctes: str, all_loads: str) -> str:
    """The statement behind the definitions that it reads."""
    columns = "sale_date, branch_id, product_id, customer_id, quantity, unit_price, sales_amount, payment_method, source_file"
    return f"{silver_ctes}, all_loads AS ({all_loads})" + LOAD_LOG_BODY_SQL.replace("{row}", f"row({columns})")
