"""Top-k per group.

``top_k`` ranks the rows of each group by a score, breaking ties by an item
column in ascending (code-point) order, and keeps the first k.  Ties at the
cut are not extended.

``row_number() <= k`` over a window lets Catalyst insert a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most k
rows per group: a group that holds a third of all rows still ships only
k rows per task to the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group: Sequence[str],
    item: str,
    score: str = "cnt",
    k: int = 10,
    rank_col: str = "rnk",
) -> DataFrame:
    """Rows ranked 1..k per group by ``score`` descending, then ``item`` ascending."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(item).asc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, order: Sequence, k: int, rank_col: str = "rnk") -> DataFrame:
    """Global top-k of a result table, numbered 1..k in ``order``.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps
    its own k best rows and only those reach the final task, so the ranking
    window runs over at most k rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
