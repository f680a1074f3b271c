"""Comma-separated extracts: reading them by header name and writing them.

An extract is a UTF-8 file with a header line. Every column is read as text;
fields that are exactly a missing-value marker become null; the file's plain
base name is kept as ``source_file``. Files read together form one batch and
must share one header: a batch whose headers disagree fails instead of
silently binding columns by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions import null_tokens_to_null

# Options that keep values byte-for-byte: RFC 4180 quoting (doubled quotes,
# quoted commas and line breaks) and no trimming of edge spaces.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def base_name(path_col: str = "_metadata.file_name"):
    """Plain file base name: Spark reports it URL-encoded (``a%20b.csv``)."""
    encoded = F.col(path_col)
    return F.url_decode(F.regexp_replace(encoded, r"\+", "%2B"))


def files_with_line_breaks(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """Paths of the extracts in which some line has an odd number of quotes.

    Only there can a quoted field go on in the next line. All other files may be cut at any
    line, so that many tasks read one file. The lines themselves are read by many tasks here.
    """
    lines = spark.read.text(list(paths) if not isinstance(paths, str) else paths)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return [r[0] for r in lines.where(quotes % 2 == 1).select("_metadata.file_path").distinct().collect()]


def scan_extracts(
    spark: SparkSession,
    paths: str | Sequence[str],
    columns: Sequence[str],
    multi_line: bool | None = None,
    map_null_tokens: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read one batch of extracts, binding columns by their header names.

    The first file's header fixes the column names; any file of the batch
    whose header differs raises when it is read. Columns come back in the
    order of ``columns``; a column missing from the header fails at once.
    ``keep`` names extra columns to carry along, such as partition columns
    discovered from ``key=value`` folders.
    Files with quoted line breaks are read by one task each, all others in
    pieces by many. ``multi_line`` says for all files which it is; without it a first
    pass over the lines finds out file by file.
    """
    if multi_line is None:
        whole = files_with_line_breaks(spark, paths)
        split = scan_extracts(spark, paths, columns, False, map_null_tokens, keep)
        if not whole:
            return split
        unsplit = scan_extracts(spark, paths, columns, True, map_null_tokens, keep)
        is_whole = F.col("_metadata.file_path").isin(whole)
        return split.where(~is_whole).unionByName(unsplit.where(is_whole))
    reader = (
        spark.read.options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("multiLine", "true" if multi_line else "false")
    )
    paths = list(paths) if not isinstance(paths, str) else paths
    first = None if multi_line else spark.read.text(paths).where(F.trim("value") != "").select("value").first()
    if first:
        # Asked for the names itself, the reader first lists every file by its own path.
        names = reader.csv(spark.sparkContext.parallelize([first[0]], 1)).columns
        reader = reader.schema(T.StructType([T.StructField(name, T.StringType()) for name in names]))
    df = reader.csv(paths)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"extract header lacks columns {missing}")
    cleaned = [
        (null_tokens_to_null(F.col(c)) if map_null_tokens else F.col(c)).alias(c) for c in columns
    ]
    return df.select(*cleaned, base_name().alias("source_file"), *keep)



def scan_batches(
    spark: SparkSession,
    batches: Sequence[str],
    columns: Sequence[str],
    multi_line: bool | None = None,
) -> DataFrame:
    """Read several batches of extracts, each with its own header, as one table."""
    out = None
    for path in batches:
        part = scan_extracts(spark, path, columns, multi_line=multi_line)
        out = part if out is None else out.unionByName(part)
    return out


def latest_extract_path(spark: SparkSession, folder: str) -> str:
    """The ``*.csv`` file of ``folder`` whose name sorts last (not recursive).

    Names, not times, decide: ``x_9.csv`` beats ``x_10.csv``. The listing is a
    distributed file scan that reads no file contents; only the one greatest
    path comes back. An empty folder is an error.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select(F.element_at(F.split("path", "/"), -1).alias("name"), "path")
    )
    best = listing.agg(F.max_by("path", "name").alias("path")).first()
    if best is None or best["path"] is None:
        raise FileNotFoundError(f"no extract in {folder}")
    return best["path"]


def scan_latest_extract(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Read only the extract of ``folder`` whose file name sorts last."""
    return scan_extracts(spark, latest_extract_path(spark, folder), columns)
