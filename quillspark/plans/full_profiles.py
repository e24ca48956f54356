"""Keyword profiles over every source shard, parsed posts and raw records alike.

A post may be delivered several times, in both forms, with fields missing here and
there.  Its records are merged by post id, so that each post counts once.  Records
without an id cannot be merged; each is a post of its own, and they stay where they
are instead of meeting under an empty key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.render import render_profiles
from quillspark.operators import keywords as kw
from quillspark.operators import posts as po
from quillspark.plans.post_text import KEYWORD_LIST_OF_TEXT_SQL
from quillspark.plans.raw_records import PARSED_RECORDS_SQL, write_parsed
from quillspark.session import new_output_dir, tasks_of
from quillspark.sources import files, tables

#: A task's posts are merged, and their keywords counted, in memory.
POSTS_PER_TASK = 100_000


def merge_deliveries(records: DataFrame) -> DataFrame:
    """``user_id, text``: one row for each post of ``records`` (post_id, user_id, text).

    Of a post's records the largest user id and the largest text count, so the
    result depends neither on their order nor on how often each was delivered.
    """
    has_id = F.coalesce(F.col("post_id") != "", F.lit(False))
    merged = records.where(has_id).groupBy("post_id").agg(F.max("user_id").alias("user_id"), F.max("text").alias("text"))
    return merged.select("user_id", "text").unionByName(records.where(~has_id).select("user_id", "text"))


def full_dataset_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each user's ten most frequent keywords over all shards: ``user_id, keyword, cnt, rnk``.

    Below ``out`` stand the rejected raw records with a reason (``parsed/status=quarantine``),
    the profiles, and a profile CSV with one record for each user (``profile_file``).
    """
    out = out or new_output_dir(spark, "full_dataset_profiles")
    raw, _ = write_parsed(tables.tweet_lines(spark, root), out)
    parsed = tables.tweet_text(spark, root)
    columns = ["post_id", "user_id", "text"]
    with tasks_of(spark, parsed.count() + raw.count(), POSTS_PER_TASK):
        posts = merge_deliveries(po.spread(parsed).select(*columns).unionByName(raw.select(*columns)))
        counts = (po.post_keyword_tokens(posts.where("user_id IS NOT NULL"), ["user_id"])
                  .groupBy("user_id", "keyword").agg(F.count(F.lit(1)).alias("cnt")))
        files.write_table(kw.top_keywords(counts).select("user_id", "keyword", "cnt", "rnk"), f"{out}/profiles", mode="overwrite")
        profiles = spark.read.parquet(f"{out}/profiles")
        files.write_csv(render_profiles(profiles), f"{out}/profile_file", mode="overwrite")
    return profiles


FULL_DATASET_PROFILES_SQL = f"""
WITH raw AS ({PARSED_RECORDS_SQL}),
records AS (SELECT post_id, user_id, text FROM tweet_text UNION ALL SELECT post_id, user_id, text FROM raw),
posts AS (
  SELECT max(user_id) AS user_id, max(text) AS text FROM records WHERE post_id <> '' GROUP BY post_id
  UNION ALL
  SELECT user_id, text FROM records WHERE post_id IS NULL OR post_id = ''
),
tokens AS (SELECT user_id, unnest({KEYWORD_LIST_OF_TEXT_SQL}) AS keyword FROM posts WHERE user_id IS NOT NULL),
counts AS (SELECT user_id, keyword, count(*) AS cnt FROM tokens GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, keyword) AS rnk FROM counts)
SELECT user_id, keyword, cnt, CAST(rnk AS INTEGER) AS rnk FROM ranked WHERE rnk <= 10
"""
