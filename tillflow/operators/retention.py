"""Storage retention plan: label object versions by layer and age.

Only labels are computed; nothing is deleted. The rule table is a handful of
literal rows joined on (prefix, version state), so it is broadcast by size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lifecycle rules per object-key prefix and version state:
# (prefix, current version?, transition action, transition days, expire days)
RETENTION_RULES = (
    ("raw", True, "infrequent", 30, 365),
    ("raw", False, "infrequent", 30, 180),
    ("silver", True, "archive", 60, 540),
    ("gold", True, "archive", 90, 730),
)

DEFAULT_AS_OF = dt.datetime(2027, 1, 31, tzinfo=dt.timezone.utc)


def retention_plan(objects: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, rules=RETENTION_RULES) -> DataFrame:
    """Label each object version keep, infrequent, archive or expire.

    Age is whole UTC days from the creation date (current versions) or the
    superseded date (older versions) to ``as_of``'s date. A threshold applies
    at ``age >= days``; expiry beats transition; no matching rule means keep.
    The prefix is the object key's first path segment; the layer column is
    not used.
    """
    spark = objects.sparkSession
    rule_df = spark.createDataFrame(
        list(rules), "_prefix string, _current boolean, _action string, _after int, _expire int"
    )
    as_of_day = F.lit(as_of.astimezone(dt.timezone.utc).date())
    since = F.coalesce(F.col("superseded_at"), F.col("created_at"))
    keyed = objects.select(
        "version_id",
        "object_key",
        F.datediff(as_of_day, F.to_date(since)).cast("int").alias("age_days"),
        F.split("object_key", "/")[0].alias("_prefix"),
        F.col("superseded_at").isNull().alias("_current"),
    )
    j = keyed.join(F.broadcast(rule_df), ["_prefix", "_current"], "left")
    action = (
        F.when(F.col("_expire").isNotNull() & (F.col("age_days") >= F.col("_expire")), "expire")
        .when(F.col("_after").isNotNull() & (F.col("age_days") >= F.col("_after")), F.col("_action"))
        .otherwise("keep")
    )
    return j.select("version_id", "object_key", "age_days", action.alias("action"))


# DuckDB statement stating the plan at the default date, used as an independent check.
RETENTION_PLAN_SQL = """
WITH a AS (
  SELECT version_id, object_key, split_part(object_key, '/', 1) AS prefix,
         superseded_at IS NULL AS cur,
         CAST(date_diff('day', CAST(COALESCE(superseded_at, created_at) AT TIME ZONE 'UTC' AS DATE),
                        DATE '2027-01-31') AS INTEGER) AS age_days
  FROM bucket_objects)
SELECT version_id, object_key, age_days,
  CASE
    WHEN prefix = 'raw' AND cur THEN CASE WHEN age_days >= 365 THEN 'expire'
      WHEN age_days >= 30 THEN 'infrequent' ELSE 'keep' END
    WHEN prefix = 'raw' AND NOT cur THEN CASE WHEN age_days >= 180 THEN 'expire'
      WHEN age_days >= 30 THEN 'infrequent' ELSE 'keep' END
    WHEN prefix = 'silver' AND cur THEN CASE WHEN age_days >= 540 THEN 'expire'
      WHEN age_days >= 60 THEN 'archive' ELSE 'keep' END
    WHEN prefix = 'gold' AND cur THEN CASE WHEN age_days >= 730 THEN 'expire'
      WHEN age_days >= 90 THEN 'archive' ELSE 'keep' END
    ELSE 'keep' END AS action
FROM a
"""
