"""Run one job from the command line.

    python -m tillflow daily_sales /data/landed --output /data/out/daily_sales

Without ``--output`` the first rows are printed. The Spark session comes from
the environment (``spark-submit`` settings or local defaults).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tillflow import jobs


# Printed rows come by day and branch where the result has them.
READING_ORDER = ("sale_day", "branch_id")


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in ("silver_frame", "silver_sales_frame")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillflow", description="Run a tillflow job over a data folder.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding the landed tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--tables", help="folder where medallion_build puts its tables, for stored_report to read")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    if args.tables and "tables" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no --tables")
    spark = SparkSession.builder.appName(f"tillflow-{args.job}").getOrCreate()
    result = job(spark, args.folder, **({"tables": args.tables} if args.tables else {}))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        order = [c for c in READING_ORDER if c in result.columns]
        (result.orderBy(*order) if order else result).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
