"""Column expressions for cleaning landed text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole field values that mean "missing" in a landed extract (the default
# missing-value markers of common CSV readers). A field equal to one of these,
# exactly, becomes null before any other cleaning.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The start of a time of day that no date precedes.
TIME_ALONE = r"^\s*T?\d{1,2}:"

# Characters Python's str.strip() removes: ASCII tab to carriage return, the
# four information separators, space, next line, no-break space, ogham space,
# the en quad to hair space block, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

# A run of cased letters (upper, lower or title case) or a run of anything else.
CASED_RUNS = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"


def null_tokens_to_null(c: Column) -> Column:
    """Null when the whole value is a missing-value marker, else unchanged."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip(c: Column) -> Column:
    """Remove Unicode whitespace from both ends, as Python's ``str.strip``."""
    return F.regexp_replace(c, EDGE_WHITESPACE, "")


def title_case(c: Column) -> Column:
    """Python's ``str.title``: every run of cased letters starts upper case.

    ``initcap`` only looks at spaces, so ``t-SHIRTS`` would become ``T-shirts``;
    splitting into cased runs first gives ``T-Shirts`` as Python does.
    """
    runs = F.regexp_extract_all(c, F.lit(CASED_RUNS), 0)
    return F.when(c.isNotNull(), F.array_join(F.transform(runs, lambda r: F.initcap(r)), ""))


def to_instant(c: Column) -> Column:
    """ISO-8601 text to a UTC instant; zone-less text is read as UTC.

    Relies on the session time zone being UTC (see ``prepare_session``). Text
    that is not a timestamp fails the job instead of turning into null. So does
    a time without a day, which a plain cast would place on the day of the run.
    """
    dayless = F.concat(F.lit("no day in "), c)
    return F.when(c.rlike(TIME_ALONE), dayless).otherwise(c).cast("timestamp")


def to_whole(c: Column) -> Column:
    """Numeric text to a long, truncating toward zero; null becomes 0.

    Goes through double because an exact cast of ``"2.9"`` to long fails.
    """
    return F.coalesce(c.cast("double"), F.lit(0.0)).cast("long")


def to_money(c: Column) -> Column:
    """Money text to double; non-numeric text fails the job."""
    return c.cast("double")


MONEY_SUM_TYPE = "decimal(18,4)"


def exact_sum(c: Column) -> Column:
    """Sum of money that does not depend on partitioning or row order.

    Each value is taken to four decimals and summed as a decimal, then turned
    back into a double. A double sum would change in the last bits with the
    order in which partitions are combined.
    """
    return F.sum(c.cast(MONEY_SUM_TYPE)).cast("double")


def utc_day(c: Column) -> Column:
    """UTC calendar day of an instant (the session zone is UTC)."""
    return F.to_date(c)


def utc_month(c: Column) -> Column:
    """First day of the UTC month of an instant or date."""
    return F.trunc(F.to_date(c), "month")
