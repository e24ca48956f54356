"""Keyword counting and per-user profiles over the stored keyword table.

The keyword table holds one row per loaded post with its keywords joined by
single spaces.  Counting is exact and distributed:

    Scan -> Generate(explode) -> HashAggregate(partial) -> Exchange
         -> HashAggregate(final) -> WindowGroupLimit(partial) -> Exchange
         -> WindowGroupLimit -> Window -> Filter

Partial aggregation on (user_id, keyword) makes a heavy user cheap to shuffle,
and the partial top-k keeps at most k rows per user and task before the
shuffle by user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.functions.pieces import keyword_pieces, split_pieces
from quillspark.operators.ranking import top_k

PROFILE_SIZE = 10


def keyword_occurrences(rows: DataFrame, keep: Sequence[str] = ("load_seq", "user_id", "shard"),
                        keywords: str = "keywords") -> DataFrame:
    """One row per non-empty piece with its 1-based position among all pieces."""
    exploded = rows.select(*keep, F.posexplode(split_pieces(keywords)).alias("_pos", "keyword"))
    return (exploded.where(F.col("keyword") != "")
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), "keyword"))


def keyword_tokens(rows: DataFrame, by: Sequence[str] = ("user_id",),
                   keywords: str = "keywords") -> DataFrame:
    """One row per non-empty piece, keeping only the ``by`` columns."""
    return rows.select(*by, F.explode(keyword_pieces(keywords)).alias("keyword"))


def keyword_counts(rows: DataFrame, by: Sequence[str] = ("user_id",),
                   keywords: str = "keywords") -> DataFrame:
    """Occurrences of each keyword per ``by`` group: columns ``*by, keyword, cnt``."""
    return (keyword_tokens(rows, by, keywords)
            .groupBy(*by, "keyword")
            .agg(F.count(F.lit(1)).alias("cnt")))


def top_keywords(counts: DataFrame, by: Sequence[str] = ("user_id",),
                 k: int = PROFILE_SIZE) -> DataFrame:
    """The k keywords of each group with the highest cnt, ties by keyword."""
    return top_k(counts, by, "keyword", "cnt", k)


def profiles(rows: DataFrame, k: int = PROFILE_SIZE, by: Sequence[str] = ("user_id",),
             keywords: str = "keywords") -> DataFrame:
    """Per-user top-k profiles: ``*by, keyword, cnt, rnk``."""
    ranked = top_keywords(keyword_counts(rows, by, keywords), by, k)
    return ranked.select(*by, "keyword", "cnt", "rnk")


def keyword_bags(counts: DataFrame, by: str = "user_id") -> DataFrame:
    """Each user's counts gathered into one MAP<keyword, cnt>."""
    return (counts.groupBy(by)
            .agg(F.map_from_entries(F.collect_list(F.struct("keyword", "cnt"))).alias("bag")))


def keyword_lists(counts: DataFrame, by: str = "user_id") -> DataFrame:
    """Each user's counts as one array of (keyword, cnt), by cnt desc then keyword."""
    # Sort key (-cnt, keyword) inside the struct so array_sort orders as wanted.
    entries = F.collect_list(F.struct((-F.col("cnt")).alias("neg"), "keyword", "cnt"))
    ordered = F.transform(F.array_sort(entries),
                          lambda e: F.struct(e["keyword"].alias("keyword"), e["cnt"].alias("cnt")))
    return (counts.groupBy(by)
            .agg(F.count(F.lit(1)).alias("n_keywords"), ordered.alias("keywords")))
