"""Append-only raw history: landing batches, file versions and as-of reads.

Every landed file version is kept. A file re-sent in a later batch under the
same name supersedes its earlier version for current reads, while the earlier
version stays readable with an as-of read. The helpers here only aggregate
file-level keys (source_file, batch_id) and semi-join the rows against them,
so data rows are never shuffled by file: a file holding a third of all rows
does not land in a single task.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.schemas import DATA_COLUMNS
from tillflow.sources.extracts import scan_extracts
from tillflow.sources.storage import committed_children


def current_versions(raw: DataFrame) -> DataFrame:
    """Rows of each source file's newest landed version (largest batch_id).

    The list of files goes to every task, so that the rows stay where they are read.
    """
    newest = raw.groupBy("source_file").agg(F.max("batch_id").alias("batch_id"))
    return raw.join(F.broadcast(newest), ["source_file", "batch_id"], "left_semi").select(*raw.columns)


def as_of(raw: DataFrame, as_of_batch: int) -> DataFrame:
    """Raw rows as they stood after landing batch ``as_of_batch``.

    Each file is read in its newest version not above that batch; files first
    landed later are absent. A later landing never changes this answer.
    """
    return current_versions(raw.where(F.col("batch_id") <= F.lit(as_of_batch)))


def file_manifest(landed_files: DataFrame, raw_by_dataset: Mapping[str, DataFrame]) -> DataFrame:
    """One row per listed file version with its object key and data row count.

    Header-only files are listed but hold no rows; they count 0. Rows whose
    file version is not listed are ignored. The row counts are computed by a
    partial aggregation per dataset, so only one small row per file version
    reaches the join.
    """
    listing = landed_files.groupBy("dataset", "source_file", "batch_id").agg(
        F.min("landed_at").alias("landed_at")
    )
    counts = None
    for dataset, raw in raw_by_dataset.items():
        c = raw.groupBy("source_file", "batch_id").agg(F.count(F.lit(1)).alias("row_count"))
        c = c.withColumn("dataset", F.lit(dataset))
        counts = c if counts is None else counts.unionByName(c)
    joined = listing.join(counts, ["dataset", "source_file", "batch_id"], "left")
    return joined.select(
        "dataset",
        "source_file",
        "batch_id",
        F.concat(F.lit("raw/"), F.col("dataset"), F.lit("/"), F.col("source_file")).alias("object_key"),
        "landed_at",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
    )


def land_batches(
    spark: SparkSession,
    staged: str,
    dataset: str,
    arrivals: DataFrame,
    history: str,
    multi_line: bool | None = None,
) -> None:
    """Land staged extract files into the raw history, partitioned by batch.

    ``staged`` holds one folder per landing batch, ``batch_id=<n>``, with the
    batch's extract files in it; every file is landed, not only the last by
    name. ``arrivals`` lists the files (batch_id, source_file, landed_at).
    Every landing has folders of its own under ``<history>/rows`` and ``<history>/files``,
    the listing of its files, header-only ones included. The listing is written last and
    makes the landing valid as a whole; of a batch that landed several times, the
    newest valid landing counts. A landing that stops at any point therefore leaves
    the earlier one readable, and landing a batch again replaces that batch only.
    Values are kept as text, null tokens included; only empty fields are null.
    All files of one call must share one header, else the read fails and nothing
    becomes valid.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    landing = f"{stamp}-{uuid.uuid4().hex[:8]}"
    columns = DATA_COLUMNS[dataset]
    rows = scan_extracts(spark, staged, columns, multi_line=multi_line, map_null_tokens=False, keep=("batch_id",))
    rows = rows.withColumn("batch_id", F.col("batch_id").cast("long"))
    # The list of files goes to every task, so that the rows are only shuffled to store them by batch.
    arrivals = F.broadcast(arrivals.select(F.col("batch_id").cast("long").alias("batch_id"), "source_file", "landed_at"))
    landed = rows.join(arrivals, ["batch_id", "source_file"], "left")
    _write_by_batch(landed.select(*columns, "source_file", "landed_at", "batch_id"), f"{history}/rows/landing={landing}")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "false")
        .load(staged)
        .select(
            F.col("batch_id").cast("long").alias("batch_id"),
            F.url_decode(F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\+", "%2B")).alias("source_file"),
            F.col("length").alias("size_bytes"),
        )
        .join(arrivals, ["batch_id", "source_file"], "left")
        .select(
            F.lit(dataset).alias("dataset"),
            "source_file",
            F.concat(F.lit(f"raw/{dataset}/"), F.col("source_file")).alias("object_key"),
            "landed_at",
            "size_bytes",
            "batch_id",
        )
    )
    _write_by_batch(listing, f"{history}/files/landing={landing}")


def _write_by_batch(table: DataFrame, path: str) -> None:
    """Store each batch in few files, however many tasks read its extracts; large batches are split."""
    table.hint("rebalance", "batch_id").write.mode("errorifexists").partitionBy("batch_id").parquet(path)


PARTITIONS = "landing string, batch_id long"


def read_history(spark: SparkSession, history: str, dataset: str) -> DataFrame:
    """Landed rows of a raw history in the raw table's column order."""
    current = read_listing(spark, history).select("batch_id", "landing").distinct()
    # Landings of header-only files leave no Parquet file to take the schema from.
    text = ", ".join(f"{c} string" for c in (*DATA_COLUMNS[dataset], "source_file"))
    stored = spark.read.schema(f"{text}, landed_at timestamp, {PARTITIONS}").parquet(f"{history}/rows")
    rows = stored.join(current, ["batch_id", "landing"], "left_semi")
    return rows.select(*DATA_COLUMNS[dataset], "source_file", "batch_id", "landed_at")


def read_listing(spark: SparkSession, history: str) -> DataFrame:
    """The recorded file listing of a raw history, one row per file of each batch's newest valid landing."""
    valid = [folder.rsplit("=", 1)[1] for folder in committed_children(spark, f"{history}/files")]
    listed = f"dataset string, source_file string, object_key string, landed_at timestamp, size_bytes long, {PARTITIONS}"
    files = spark.read.schema(listed).parquet(f"{history}/files").where(F.col("landing").isin(valid))
    newest = files.groupBy("batch_id").agg(F.max("landing").alias("landing"))
    return files.join(newest, ["batch_id", "landing"], "left_semi")


def latest_extract(landed_files: DataFrame, raw_by_dataset: Mapping[str, DataFrame]) -> DataFrame:
    """Per dataset, the listed file whose name sorts last and its row count.

    Names are compared as plain strings (``x_9.csv`` beats ``x_10.csv``);
    header-only files count, with 0 rows. The rows are those of the newest
    listed version of that file. A dataset with no listed file fails the job.
    """
    spark = landed_files.sparkSession
    chosen = landed_files.groupBy("dataset").agg(F.max("source_file").alias("source_file"))
    version = landed_files.join(chosen, ["dataset", "source_file"], "left_semi").groupBy(
        "dataset", "source_file"
    ).agg(F.max("batch_id").alias("batch_id"))
    counts = None
    for dataset, raw in raw_by_dataset.items():
        c = raw.groupBy("source_file", "batch_id").agg(F.count(F.lit(1)).alias("row_count"))
        c = c.withColumn("dataset", F.lit(dataset))
        counts = c if counts is None else counts.unionByName(c)
    expected = spark.createDataFrame([(d,) for d in raw_by_dataset], "dataset string")
    rows = expected.join(version, "dataset", "left").join(counts, ["dataset", "source_file", "batch_id"], "left")
    checked = F.when(
        F.col("source_file").isNull(), F.raise_error(F.concat(F.lit("no extract for "), F.col("dataset")))
    ).otherwise(F.col("source_file"))
    return rows.select(
        "dataset",
        checked.cast("string").alias("source_file"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
    )


# DuckDB statements stating the manifest and the as-of read, used as
# independent checks.
FILE_MANIFEST_SQL = """
WITH counts AS (
  SELECT 'sales' AS dataset, source_file, batch_id, count(*) AS n FROM raw_sales GROUP BY 2, 3
  UNION ALL SELECT 'products', source_file, batch_id, count(*) FROM raw_products GROUP BY 2, 3
  UNION ALL SELECT 'customers', source_file, batch_id, count(*) FROM raw_customers GROUP BY 2, 3
  UNION ALL SELECT 'inventory', source_file, batch_id, count(*) FROM raw_inventory GROUP BY 2, 3),
listing AS (
  SELECT dataset, source_file, batch_id, min(landed_at) AS landed_at FROM landed_files GROUP BY 1, 2, 3)
SELECT l.dataset, l.source_file, l.batch_id, 'raw/' || l.dataset || '/' || l.source_file AS object_key,
       l.landed_at, CAST(COALESCE(c.n, 0) AS BIGINT) AS row_count
FROM listing l LEFT JOIN counts c USING (dataset, source_file, batch_id)
"""

RAW_AS_OF_SQL = """
SELECT * FROM raw_sales WHERE (source_file, batch_id) IN
  (SELECT (source_file, max(batch_id)) FROM raw_sales WHERE batch_id <= 400 GROUP BY source_file)
"""

LATEST_EXTRACT_SQL = """
WITH ch AS (SELECT dataset, max(source_file) AS sf FROM landed_files GROUP BY 1),
v AS (SELECT l.dataset, l.source_file, max(l.batch_id) AS b FROM landed_files l
      JOIN ch ON l.dataset = ch.dataset AND l.source_file = ch.sf GROUP BY 1, 2),
counts AS (
  SELECT 'sales' AS dataset, source_file, batch_id, count(*) AS n FROM raw_sales GROUP BY 2, 3
  UNION ALL SELECT 'products', source_file, batch_id, count(*) FROM raw_products GROUP BY 2, 3
  UNION ALL SELECT 'customers', source_file, batch_id, count(*) FROM raw_customers GROUP BY 2, 3
  UNION ALL SELECT 'inventory', source_file, batch_id, count(*) FROM raw_inventory GROUP BY 2, 3)
SELECT v.dataset, v.source_file, CAST(COALESCE(c.n, 0) AS BIGINT) AS row_count
FROM v LEFT JOIN counts c ON c.dataset = v.dataset AND c.source_file = v.source_file AND c.batch_id = v.b
"""
