"""Jobs over the stored keyword table (``users_keywords``).

Every job takes the session and the folder that holds the tables and
returns a DataFrame; nothing is collected.  Counting follows one rule
throughout: split the keyword string at every single space, ignore empty
pieces and NULL strings, compare case-sensitively, count repeated rows
again.  Rankings order by count descending, then keyword ascending in
code-point order, and never extend ties at the cut.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; the test suite compares the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.pieces import keyword_pieces, n_pieces
from quillspark.operators import keywords as kw
from quillspark.operators.ranking import rank_all
from quillspark.sources import tables


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return tables.users_keywords(spark, root)


# ----------------------------------------------------------------- counting

def keyword_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """One row per keyword occurrence, with its 1-based position in the row."""
    return kw.keyword_occurrences(_rows(spark, root))


KEYWORD_OCCURRENCES_SQL = r"""
WITH p AS (
  SELECT load_seq, user_id, shard,
         unnest(string_split(keywords, ' ')) AS keyword,
         unnest(range(1, len(string_split(keywords, ' ')) + 1)) AS pos
  FROM users_keywords WHERE keywords IS NOT NULL
)
SELECT load_seq, user_id, shard, CAST(pos AS INTEGER) AS pos, keyword FROM p WHERE keyword <> ''
"""


def keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each keyword per user."""
    return kw.keyword_counts(_rows(spark, root))


_COUNTS_CTE = r"""
pieces AS (
  SELECT user_id, unnest(string_split(keywords, ' ')) AS keyword
  FROM users_keywords WHERE keywords IS NOT NULL
), counts AS (
  SELECT user_id, keyword, count(*) AS cnt FROM pieces WHERE keyword <> '' GROUP BY user_id, keyword
)"""

KEYWORD_COUNTS_SQL = "WITH" + _COUNTS_CTE + "\nSELECT user_id, keyword, cnt FROM counts"

USER_PROFILES_SQL = "WITH" + _COUNTS_CTE + r""", ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, keyword) AS rnk FROM counts
)
SELECT user_id, keyword, cnt, CAST(rnk AS INTEGER) AS rnk FROM ranked WHERE rnk <= 10
"""


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each user's ten most frequent keywords with counts, over the whole table."""
    return kw.profiles(_rows(spark, root), k=kw.PROFILE_SIZE)


def top_k_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each user's k most frequent keywords."""
    return kw.profiles(_rows(spark, root), k=k)


def keyword_bags(spark: SparkSession, root: str) -> DataFrame:
    """Each user's keyword counts as one MAP<keyword, cnt>."""
    return kw.keyword_bags(kw.keyword_counts(_rows(spark, root)))


def keyword_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each user's full keyword counts as one list sorted by count."""
    return kw.keyword_lists(kw.keyword_counts(_rows(spark, root)))


def user_keyword_shares(spark: SparkSession, root: str) -> DataFrame:
    """Top-ten profiles with each keyword's share of all the user's occurrences.

    The totals and the ranking both start from the counts per user and
    keyword, so the table is read and split once.
    """
    counts = kw.keyword_counts(_rows(spark, root))
    totals = counts.groupBy("user_id").agg(F.sum("cnt").alias("_total"))
    ranked = kw.top_keywords(counts)
    return (ranked.join(totals, "user_id")
            .select("user_id", "rnk", "keyword", "cnt",
                    (F.col("cnt") / F.col("_total")).cast("double").alias("share")))


USER_KEYWORD_SHARES_SQL = "WITH" + _COUNTS_CTE + r""", tot AS (
  SELECT user_id, sum(cnt) AS total FROM counts GROUP BY user_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, keyword) AS rnk FROM counts
)
SELECT r.user_id, CAST(rnk AS INTEGER) AS rnk, keyword, cnt, CAST(cnt AS DOUBLE) / total AS share
FROM ranked r JOIN tot USING (user_id) WHERE rnk <= 10
"""


def distinctive_keywords(spark: SparkSession, root: str, k: int = kw.PROFILE_SIZE) -> DataFrame:
    """Each user's k most characteristic keywords: written often by the user and by few others.

    The score is cnt * ln(users with keywords / users with this keyword).
    """
    counts = kw.keyword_counts(_rows(spark, root))
    users = counts.select(F.count_distinct("user_id")).scalar()
    spread = counts.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_users"))
    scored = counts.join(spread, "keyword").withColumn(
        "score", F.round(F.col("cnt") * F.ln(users / F.col("n_users")), 6))
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "keyword")
    return (scored.withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= k)
            .select("user_id", "rnk", "keyword", "cnt", "n_users", "score"))


DISTINCTIVE_KEYWORDS_SQL = "WITH" + _COUNTS_CTE + r""", n AS (
  SELECT keyword, count(*) AS n_users FROM counts GROUP BY keyword
), s AS (
  SELECT user_id, keyword, cnt, n_users,
         round(cnt * ln((SELECT count(DISTINCT user_id) FROM counts) / n_users::DOUBLE), 6) AS score
  FROM counts JOIN n USING (keyword)
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, keyword) AS rnk FROM s)
SELECT user_id, CAST(rnk AS INTEGER) AS rnk, keyword, cnt, n_users, score FROM r WHERE rnk <= 10
"""


def profiles_by_shard(spark: SparkSession, root: str) -> DataFrame:
    """Each user's top ten keywords within each source shard."""
    p = kw.profiles(_rows(spark, root), by=("user_id", "shard"))
    return p.select("user_id", "shard", "rnk", "keyword", "cnt")


PROFILES_BY_SHARD_SQL = r"""
WITH pieces AS (
  SELECT user_id, shard, unnest(string_split(keywords, ' ')) AS keyword
  FROM users_keywords WHERE keywords IS NOT NULL
), counts AS (
  SELECT user_id, shard, keyword, count(*) AS cnt FROM pieces WHERE keyword <> ''
  GROUP BY user_id, shard, keyword
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, shard ORDER BY cnt DESC, keyword) AS rnk
  FROM counts
)
SELECT user_id, shard, CAST(rnk AS INTEGER) AS rnk, keyword, cnt FROM ranked WHERE rnk <= 10
"""


def global_keyword_counts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most used keywords of the whole table, with their number of users."""
    counts = kw.keyword_counts(_rows(spark, root))
    per_kw = counts.groupBy("keyword").agg(F.sum("cnt").alias("cnt"),
                                           F.count(F.lit(1)).alias("n_users"))
    ranked = rank_all(per_kw, [F.col("cnt").desc(), F.col("keyword").asc()], k)
    return ranked.select(F.col("rnk").cast("int"), "keyword", "cnt", "n_users")


GLOBAL_KEYWORD_COUNTS_SQL = "WITH" + _COUNTS_CTE + r""", g AS (
  SELECT keyword, sum(cnt) AS cnt, count(*) AS n_users FROM counts GROUP BY keyword
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY cnt DESC, keyword) AS rnk FROM g
)
SELECT CAST(rnk AS INTEGER) AS rnk, keyword, CAST(cnt AS BIGINT) AS cnt, n_users
FROM ranked WHERE rnk <= 100
"""


def distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Users of the keyword table with their row counts."""
    return _rows(spark, root).groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))


DISTINCT_USERS_SQL = "SELECT user_id, count(*) AS n_rows FROM users_keywords GROUP BY user_id"


def users_without_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Users none of whose rows holds a keyword, so they get no profile."""
    rows = _rows(spark, root)
    per_user = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("keywords").isNull()).alias("n_null"),
        F.max(n_pieces("keywords")).alias("_most"))
    return per_user.where(F.col("_most") == 0).select("user_id", "n_rows", "n_null")


USERS_WITHOUT_KEYWORDS_SQL = r"""
SELECT user_id, count(*) AS n_rows, count(*) FILTER (WHERE keywords IS NULL) AS n_null
FROM users_keywords GROUP BY user_id
HAVING coalesce(max(len(list_filter(string_split(keywords, ' '), lambda x: x <> ''))), 0) = 0
"""


def keyword_cooccurrence(spark: SparkSession, root: str, min_count: int = 20) -> DataFrame:
    """Pairs of keywords used together in the same row, with rows and users.

    The rows are dealt out by user while they are small.  Pairs are then
    generated inside each row from its distinct keywords and counted by user
    where they are, so that only one row for each pair and task is shuffled.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = _rows(spark, root).select("user_id", "keywords").repartition(tasks, "user_id")
    sets = rows.select("user_id", F.array_sort(F.array_distinct(keyword_pieces("keywords"))).alias("ks"))
    firsts = sets.select("user_id", "ks", F.posexplode("ks").alias("_i", "keyword_a"))
    pairs = firsts.select("user_id", "keyword_a",
                          F.explode(F.slice("ks", F.col("_i") + 2, 1 << 30)).alias("keyword_b"))
    per_user = pairs.groupBy("keyword_a", "keyword_b", "user_id").agg(F.count(F.lit(1)).alias("c"))
    return (per_user.groupBy("keyword_a", "keyword_b")
            .agg(F.sum("c").alias("cnt"), F.count(F.lit(1)).alias("n_users"))
            .where(F.col("cnt") >= min_count))


KEYWORD_COOCCURRENCE_SQL = r"""
WITH s AS (
  SELECT row_number() OVER () AS rid, user_id,
         list_distinct(list_filter(string_split(keywords, ' '), lambda x: x <> '')) AS ks
  FROM users_keywords WHERE keywords IS NOT NULL
), e AS (SELECT rid, user_id, unnest(ks) AS k FROM s),
p AS (
  SELECT a.k AS keyword_a, b.k AS keyword_b, a.user_id
  FROM e a JOIN e b ON a.rid = b.rid AND a.k < b.k
)
SELECT keyword_a, keyword_b, count(*) AS cnt, count(DISTINCT user_id) AS n_users
FROM p GROUP BY keyword_a, keyword_b HAVING count(*) >= 20
"""
