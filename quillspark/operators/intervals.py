"""User intervals: consecutive id ranges holding a fixed number of users.

Later jobs work range by range, so the ranges must balance users, not rows.
Interval i holds the distinct ids numbered i*N .. i*N+N-1 in ascending
order; ``ntile`` would be wrong here because it fixes the number of buckets,
not their size.  Numbering uses ``number_distinct``, which never moves all
ids into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillspark.operators.numbering import number_distinct

DEFAULT_USERS_PER_INTERVAL = 200_000


def numbered_users(rows: DataFrame, col: str = "user_id") -> DataFrame:
    """Distinct user ids with their 0-based ascending number ``pos``."""
    return number_distinct(rows, col, "pos")


def user_intervals(rows: DataFrame, size: int = DEFAULT_USERS_PER_INTERVAL,
                   max_intervals: int | None = None, col: str = "user_id") -> DataFrame:
    """``interval_id, min_id, max_id, n_users`` for intervals of ``size`` users."""
    if size < 1:
        raise ValueError("size must be at least 1")
    numbered = numbered_users(rows, col)
    if max_intervals is not None:
        numbered = numbered.where(F.col("pos") < F.lit(int(size) * int(max_intervals)))
    return (numbered.groupBy(F.expr(f"pos div {int(size)}").alias("interval_id"))
            .agg(F.min(col).alias("min_id"), F.max(col).alias("max_id"),
                 F.count(F.lit(1)).alias("n_users")))


def user_page(rows: DataFrame, offset: int, limit: int, col: str = "user_id") -> DataFrame:
    """Distinct ids numbered ``offset .. offset+limit-1``: ``user_id, pos``."""
    if offset < 0 or limit < 1:
        raise ValueError("offset must be >= 0 and limit >= 1")
    numbered = numbered_users(rows, col)
    return numbered.where((F.col("pos") >= offset) & (F.col("pos") < offset + limit))


def page_bounds(page: DataFrame, col: str = "user_id") -> DataFrame:
    """Exactly one row: min_id, max_id, n_users of a page (NULL, NULL, 0 when empty)."""
    return page.agg(F.min(col).alias("min_id"), F.max(col).alias("max_id"),
                    F.count(F.lit(1)).alias("n_users"))


def stored_intervals(lines: DataFrame) -> DataFrame:
    """Interval-file lines with both bounds present: ``line_no, min_id, max_id``."""
    return (lines.where(F.col("min_id").isNotNull() & F.col("max_id").isNotNull())
            .select("line_no", "min_id", "max_id"))


def merge_ranges(lines: DataFrame) -> DataFrame:
    """Smallest set of disjoint ranges with the same union as the lines.

    Ranges sharing an id merge; ranges that only touch stay apart.  Output:
    ``range_no, min_id, max_id, n_lines``.  The interval file has one line per
    interval of users, so the ordered window over it is small by construction.
    """
    valid = stored_intervals(lines).where(F.col("min_id") <= F.col("max_id"))
    order = Window.orderBy("min_id", "max_id", "line_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    flagged = valid.select(
        "min_id", "max_id", "line_no",
        F.when(F.col("min_id") <= F.max("max_id").over(before), 0).otherwise(1).alias("_start"),
    )
    grouped = flagged.select("min_id", "max_id", "line_no",
                             F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0))
                             .alias("_grp"))
    return (grouped.groupBy("_grp")
            .agg(F.min("min_id").alias("min_id"), F.max("max_id").alias("max_id"),
                 F.count(F.lit(1)).alias("n_lines"))
            .select((F.col("_grp") - 1).cast("long").alias("range_no"), "min_id", "max_id", "n_lines"))
