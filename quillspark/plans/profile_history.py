"""How profiles changed: from which shard until which each keyword was in a user's top ten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.operators import keywords as kw
from quillspark.session import new_output_dir
from quillspark.sources import files, tables

_TOP = "array<struct<neg: bigint, keyword: string>>"


def _with_shard(tops, step, k: int):
    """``tops`` and the top k after one more shard: the previous ones and those that the shard itself holds."""
    before = F.coalesce(F.try_element_at(tops, F.lit(-1))["top"], F.array().cast(_TOP))
    unchanged = F.filter(before, lambda old: ~F.exists(step["top"], lambda new: new["keyword"] == old["keyword"]))
    top = F.slice(F.array_sort(F.concat(step["top"], unchanged)), 1, k)
    return F.concat(tops, F.array(F.struct(step["shard"].alias("shard"), top.alias("top"))))


def profile_history_of(rows: DataFrame, k: int = kw.PROFILE_SIZE) -> DataFrame:
    """``user_id, keyword, from_shard, until_shard`` for each unbroken stay of a keyword in a user's top k.

    ``until_shard`` is the shard with which the keyword left, NULL if it is still there.

    Counts only grow, so a keyword can enter the top k only with a shard that
    holds it, and only as one of the k most frequent keywords of that shard's
    own.  Each user's history therefore needs k keywords a shard, however many
    the user writes; the counts before that cut are spread by user and keyword.
    """
    so_far = Window.partitionBy("user_id", "keyword").orderBy("shard")
    counts = kw.keyword_counts(rows, ("user_id", "shard")).withColumn("cnt", F.sum("cnt").over(so_far))
    steps = (kw.top_keywords(counts, ("user_id", "shard"), k)
             .groupBy("user_id", "shard").agg(F.collect_list(F.struct((-F.col("cnt")).alias("neg"), "keyword")).alias("top"))
             .groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("shard", "top"))).alias("steps")))
    tops = F.aggregate("steps", F.array().cast(f"array<struct<shard: int, top: {_TOP}>>"), lambda tops, step: _with_shard(tops, step, k))
    held = (steps.select("user_id", tops.alias("tops"))
            .select("user_id", "tops", F.posexplode("tops").alias("step", "now"))
            .select("user_id", "step", F.col("now.shard").alias("shard"), F.get("tops", F.col("step") + 1)["shard"].alias("next"),
                    F.explode("now.top.keyword").alias("keyword")))
    # Steps in a row keep the same distance to their rank.
    stay = F.col("step") - F.row_number().over(Window.partitionBy("user_id", "keyword").orderBy("step"))
    return (held.withColumn("stay", stay).groupBy("user_id", "keyword", "stay")
            .agg(F.min("shard").alias("from_shard"), F.max_by("next", "step").alias("until_shard")).drop("stay"))


def profile_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the history of all profiles as a table and return it.

    The top ten after shard s are the rows with ``from_shard <= s`` and
    ``until_shard`` NULL or above s.
    """
    out = out or new_output_dir(spark, "profile_history")
    files.write_table(profile_history_of(tables.users_keywords(spark, root)), out)
    return spark.read.parquet(out)


PROFILE_HISTORY_SQL = """
WITH p AS (SELECT user_id, shard, unnest(string_split(keywords, ' ')) AS keyword FROM users_keywords WHERE keywords IS NOT NULL),
c AS (SELECT user_id, keyword, shard, count(*) AS n FROM p WHERE keyword <> '' GROUP BY ALL),
s AS (SELECT shard, row_number() OVER (ORDER BY shard) AS i, lead(shard) OVER (ORDER BY shard) AS next
      FROM (SELECT DISTINCT shard FROM users_keywords)),
t AS (SELECT user_id, keyword, s.shard, i, next, sum(n) AS cnt FROM c JOIN s ON c.shard <= s.shard GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, shard ORDER BY cnt DESC, keyword) AS rnk FROM t),
g AS (SELECT *, i - row_number() OVER (PARTITION BY user_id, keyword ORDER BY i) AS stay FROM r WHERE rnk <= 10)
SELECT user_id, keyword, min(shard) AS from_shard,
       CASE WHEN max(i) < (SELECT max(i) FROM s) THEN max(next) END AS until_shard
FROM g GROUP BY user_id, keyword, stay
"""
