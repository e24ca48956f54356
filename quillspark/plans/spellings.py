"""Keywords that differ by one letter, under their most used spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.pieces import keyword_pieces
from quillspark.operators import posts as po
from quillspark.sources import tables


def main_spellings(counts: DataFrame) -> DataFrame:
    """``keyword, cnt, main_spelling, main_cnt`` from ``keyword, cnt``, one row per keyword.

    Two keywords are neighbours when adding, removing or replacing one letter (A-Z, a-z)
    turns one into the other.  The main spelling is the most used among a keyword
    and its neighbours, at equal counts the smallest.

    For each position, a keyword joins the group of what is left without the letter there, and
    the group of itself with room for a letter there.  All keywords of a group are
    neighbours of each other, and there are at most 53 of them, so no pairs are built.
    """
    word, n = F.col("keyword"), F.char_length("keyword")
    with_room = F.transform(F.sequence(F.lit(1), n + 1), lambda i: F.md5(F.concat(i.cast("string"), F.lit(":"), word)))
    letters = F.filter(F.sequence(F.lit(1), n), lambda i: F.substr(word, i, F.lit(1)).rlike("^[A-Za-z]$"))
    without = F.transform(letters, lambda i: F.md5(F.concat(
        i.cast("string"), F.lit(":"), F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1))))
    group = Window.partitionBy("group")
    use = F.struct((-F.col("cnt")).alias("rank"), "keyword")
    return (counts.select("keyword", "cnt", F.explode(F.concat(with_room, without)).alias("group"))
            .withColumn("best", F.min(use).over(group))
            .groupBy("keyword", "cnt").agg(F.min("best").alias("best"))
            .select("keyword", "cnt", F.col("best.keyword").alias("main_spelling"), (-F.col("best.rank")).alias("main_cnt")))


def keyword_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Every keyword of the keyword table with its uses and its main spelling."""
    rows = po.spread(tables.users_keywords(spark, root))
    return main_spellings(rows.select(F.explode(keyword_pieces("keywords")).alias("keyword"))
                          .groupBy("keyword").agg(F.count(F.lit(1)).alias("cnt")))


KEYWORD_SPELLINGS_SQL = """
WITH k AS (SELECT unnest(string_split(keywords, ' ')) AS keyword FROM users_keywords),
c AS (SELECT keyword, count(*) AS cnt FROM k WHERE keyword <> '' GROUP BY keyword),
near AS (SELECT a.keyword AS a, b.keyword AS b FROM c a JOIN c b
         ON abs(length(a.keyword) - length(b.keyword)) <= 1 AND levenshtein(a.keyword, b.keyword) = 1),
pairs AS (
  SELECT a, b FROM near WHERE len(list_filter(range(1, greatest(length(a), length(b)) + 1), lambda i: CASE
    WHEN length(a) = length(b) THEN regexp_matches(a[i], '^[A-Za-z]$') AND regexp_matches(b[i], '^[A-Za-z]$')
         AND a[:i-1] || a[i+1:] = b[:i-1] || b[i+1:]
    WHEN length(a) > length(b) THEN regexp_matches(a[i], '^[A-Za-z]$') AND a[:i-1] || a[i+1:] = b
    ELSE regexp_matches(b[i], '^[A-Za-z]$') AND b[:i-1] || b[i+1:] = a END)) > 0
  UNION ALL SELECT keyword, keyword FROM c
)
SELECT a.keyword, a.cnt, b.keyword AS main_spelling, b.cnt AS main_cnt
FROM pairs p JOIN c a ON a.keyword = p.a JOIN c b ON b.keyword = p.b
QUALIFY row_number() OVER (PARTITION BY a.keyword ORDER BY b.cnt DESC, b.keyword) = 1
"""
