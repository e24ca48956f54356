"""Profiles in which keywords that belong together, such as two-part names, count as one phrase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.pieces import keyword_pieces
from quillspark.operators import keywords as kw
from quillspark.session import new_output_dir
from quillspark.sources import files, tables

#: A pair is a phrase if it occurs, less the discount, over this many times as often as chance would have it.
LIFT, DISCOUNT = 10, 5


def _pairs(rows: DataFrame, *keep: str) -> DataFrame:
    """``*keep, at, a, b`` for each keyword a directly followed by b in a row of ``rows``."""
    each = (rows.select(*keep, keyword_pieces("keywords").alias("all"))
            .select(*keep, "all", F.posexplode("all").alias("at", "a")))
    return each.select(*keep, "at", "a", F.get("all", F.col("at") + 1).alias("b")).where(F.col("b").isNotNull())


def phrases_of(rows: DataFrame, lift: int = LIFT, discount: int = DISCOUNT) -> DataFrame:
    """The ordered pairs ``a, b`` with (n(a,b) - discount) * N > lift * n(a) * n(b)."""
    words = kw.keyword_tokens(rows, ()).groupBy("keyword").agg(F.count(F.lit(1)).cast("decimal(18,0)").alias("n"))
    total = words.agg(F.sum("n")).first()[0] or 0
    often = _pairs(rows).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > discount)
    return (often.join(words.select(F.col("keyword").alias("a"), F.col("n").alias("n_a")), "a")
            .join(words.select(F.col("keyword").alias("b"), F.col("n").alias("n_b")), "b")
            .where((F.col("n") - discount).cast("decimal(18,0)") * F.lit(total).cast("decimal(18,0)") > F.col("n_a") * F.col("n_b") * lift)
            .select("a", "b"))


def term_counts(rows: DataFrame, phrases: DataFrame) -> DataFrame:
    """``user_id, term, cnt``: rows are read from the left, and a phrase takes both its keywords.

    In a run of overlapping phrases every second one is taken, from the first
    on.  Only places that hold a phrase are brought together by row; they then
    count for the phrase and are taken off its keywords.
    """
    numbered = rows.select("user_id", "keywords", F.monotonically_increasing_id().alias("row"))
    found = _pairs(numbered, "user_id", "row").join(phrases, ["a", "b"])
    run = F.col("at") - F.row_number().over(Window.partitionBy("row").orderBy("at"))
    in_run = F.row_number().over(Window.partitionBy("row", "run").orderBy("at"))
    taken = found.withColumn("run", run).withColumn("in_run", in_run).where(F.col("in_run") % 2 == 1)

    def entry(term, n):
        return F.struct(term.alias("term"), F.lit(n).cast("long").alias("n"))

    a, b = F.col("a"), F.col("b")
    changes = taken.select("user_id", F.inline(F.array(entry(F.concat_ws(" ", a, b), 1), entry(a, -1), entry(b, -1))))
    single = kw.keyword_tokens(rows).select("user_id", F.col("keyword").alias("term"), F.lit(1).cast("long").alias("n"))
    return single.unionByName(changes).groupBy("user_id", "term").agg(F.sum("n").alias("cnt")).where(F.col("cnt") > 0)


def phrase_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each user's ten most frequent terms, keywords or phrases: ``user_id, term, cnt, rnk``."""
    rows, folder = tables.users_keywords(spark, root), new_output_dir(spark, "phrases")
    # Written first, so that Spark knows their size and sends them to the rows only if they are few.
    files.write_table(phrases_of(rows), folder)
    counts = term_counts(rows, spark.read.parquet(folder)).withColumnRenamed("term", "keyword")
    return kw.top_keywords(counts).select("user_id", F.col("keyword").alias("term"), "cnt", "rnk")


PHRASE_PROFILES_SQL = """
WITH RECURSIVE r AS (
  SELECT row_number() OVER () AS id, user_id, list_filter(string_split(keywords, ' '), lambda x: x <> '') AS ks
  FROM users_keywords WHERE keywords IS NOT NULL
), o AS (SELECT id, user_id, unnest(ks) AS a, unnest(range(1, len(ks) + 1)) AS i, unnest(ks[2:] || [NULL]) AS b FROM r WHERE len(ks) > 0),
w AS (SELECT a AS k, count(*) AS n FROM o GROUP BY a),
f AS (
  SELECT p.a, p.b FROM (SELECT a, b, count(*) AS n FROM o WHERE b IS NOT NULL GROUP BY a, b) p
  JOIN w x ON x.k = p.a JOIN w y ON y.k = p.b WHERE (p.n - 5) * (SELECT count(*) FROM o) > 10 * x.n * y.n
), m AS MATERIALIZED (SELECT o.*, f.a IS NOT NULL AS joined FROM o LEFT JOIN f ON o.a = f.a AND o.b = f.b),
walk AS (
  SELECT id, user_id, i, a, b, joined FROM m WHERE i = 1
  UNION ALL
  SELECT m.id, m.user_id, m.i, m.a, m.b, m.joined FROM walk JOIN m ON m.id = walk.id AND m.i = walk.i + 1 + CAST(walk.joined AS INTEGER)
), c AS (SELECT user_id, CASE WHEN joined THEN a || ' ' || b ELSE a END AS term, count(*) AS cnt FROM walk GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, term) AS rnk FROM c)
SELECT user_id, term, cnt, CAST(rnk AS INTEGER) AS rnk FROM k WHERE rnk <= 10
"""
