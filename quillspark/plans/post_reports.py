"""Keyword rows from post records, and validation and activity reports.

``extract_keywords``, ``load_keyword_table``, ``refresh_keyword_shard`` and
``deduplicate_posts`` write their results below the shared folder named by
``spark.checkpoint.dir`` (or an explicit ``out`` folder) and return the
written rows read back, so a caller's later actions do not recompute them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions import text as tx
from quillspark.functions.timeline import due_shard, shard_start
from quillspark.operators import posts as po
from quillspark.operators.ranking import rank_all
from quillspark.session import new_output_dir
from quillspark.sources import files, tables, versions


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return po.spread(tables.tweet_text(spark, root))


# ------------------------------------------------------------ keyword rows

def extract_keywords(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every post record of tweet_text to its keyword string, plus keyword files per shard.

    Writes ``<out>/rows`` (Parquet, all columns) and ``<out>/keyword_files``
    (CSV ``user_id,keywords`` partitioned by shard; a rerun replaces only the
    shards it covers).
    """
    out = out or new_output_dir(spark, "extract_keywords")
    rows = po.extract_keywords(_posts(spark, root))
    files.write_table(rows, f"{out}/rows", mode="overwrite")
    stored = spark.read.parquet(f"{out}/rows")
    files.write_keyword_files(stored, f"{out}/keyword_files")
    return stored.select("post_id", "user_id", "shard", "keywords")


def keywords_from_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Post CSV files ``<folder>/tweet_text_<shard>`` to keyword CSV output per shard.

    Every record gives one row, with a NULL user id if the field holds none.
    Records may span lines, so a file is read by one task; its rows are dealt
    out again before the texts are cleaned.  A rerun replaces only the shards
    that it reads.
    """
    out = out or new_output_dir(spark, "keywords_from_files")
    posts = files.read_post_csv(spark, f"{folder}/tweet_text_*").select("shard", "user_id", "text")
    spread = posts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    files.write_table(po.extract_keywords(spread, ["shard", "user_id"]), f"{out}/rows", mode="overwrite")
    rows = spark.read.parquet(f"{out}/rows")
    files.write_keyword_files(rows, f"{out}/keyword_files")
    return rows


def load_keyword_table(spark: SparkSession, root: str, out: str | None = None,
                       n_files: int | None = None) -> DataFrame:
    """Load extracted keyword rows into the keyword table, clustered by user id.

    Rows without a user id go to ``<out>/rejects`` with post_id and shard.
    The table ``<out>/table`` is range-partitioned and sorted by user_id so
    that id-range reads skip files and row groups by their statistics.  The
    range key continues with shard and post_id, so the rows of one heavy user
    spread over several consecutive files instead of one.
    """
    out = out or new_output_dir(spark, "load_keyword_table")
    rows = po.extract_keywords(_posts(spark, root))
    files.write_table(rows, f"{out}/extracted", mode="overwrite")
    extracted = spark.read.parquet(f"{out}/extracted")
    files.write_table(extracted.where(F.col("user_id").isNull()).select("post_id", "shard"),
                      f"{out}/rejects", mode="overwrite")
    n = n_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    loaded = (extracted.where(F.col("user_id").isNotNull())
              .repartitionByRange(n, "user_id", "shard", "post_id")
              .sortWithinPartitions("user_id", "shard", "post_id")
              .select("user_id", "keywords"))
    files.write_table(loaded, f"{out}/table", mode="overwrite")
    return spark.read.parquet(f"{out}/table")


def refresh_keyword_shard(spark: SparkSession, root: str, shard: int = 1,
                          store: str | None = None) -> DataFrame:
    """Rebuild one shard of the stored keyword rows, replacing what a previous run left.

    The shard's rows are written aside and then become the shard's content in
    one step, so reruns and stopped runs leave neither partial nor doubled
    rows, a shard that has no posts any more ends empty, and other shards stay
    untouched.  ``versions.read_store`` reads the whole store.
    """
    store = store or new_output_dir(spark, "keyword_store")
    posts = tables.tweet_text(spark, root).where(F.col("shard") == shard)
    rows = po.extract_keywords(po.spread(posts)).select("post_id", "user_id", "shard", "keywords")
    return versions.replace_part(rows, store, shard)


def deduplicate_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per post id: earliest shard, number of copies, largest non-NULL fields."""
    out = out or new_output_dir(spark, "deduplicate_posts")
    dedup = (tables.tweet_text(spark, root).groupBy("post_id")
             .agg(F.min("shard").alias("first_shard"), F.count(F.lit(1)).alias("n_copies"),
                  F.max("user_id").alias("user_id"), F.max("text").alias("text"),
                  F.max("posted_at").alias("posted_at")))
    files.write_table(dedup, f"{out}/posts", mode="overwrite")
    return spark.read.parquet(f"{out}/posts")


DEDUPLICATE_POSTS_SQL = """
SELECT post_id, min(shard) AS first_shard, count(*) AS n_copies, max(user_id) AS user_id,
       max(text) AS text, max(posted_at) AS posted_at
FROM tweet_text GROUP BY post_id
"""


# ------------------------------------------------------------- reports

def retweet_share_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user: posts, posts whose first word is exactly 'RT', and their share."""
    posts = tables.tweet_text(spark, root).where(F.col("user_id").isNotNull())
    per_user = posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(tx.starts_with_retweet_marker("text")).alias("n_retweets"))
    return per_user.withColumn("share", (F.col("n_retweets") / F.col("n_posts")).cast("double"))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: posts, keyword occurrences, distinct keywords, shards, first and last post."""
    posts = _posts(spark, root).where(F.col("user_id").isNotNull())
    activity = posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("shard").alias("n_shards"),
        F.min("posted_at").alias("first_at"), F.max("posted_at").alias("last_at"))
    per_kw = (po.post_keyword_tokens(posts, ["user_id"])
              .groupBy("user_id", "keyword").agg(F.count(F.lit(1)).alias("c")))
    words = per_kw.groupBy("user_id").agg(F.sum("c").alias("n_keywords"),
                                          F.count(F.lit(1)).alias("n_distinct"))
    return (activity.join(words, "user_id", "left")
            .select("user_id", "n_posts",
                    F.coalesce("n_keywords", F.lit(0)).cast("long").alias("n_keywords"),
                    F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                    "n_shards", "first_at", "last_at"))


def heaviest_users(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k users with the most posts and their share of all posts with a user id."""
    posts = tables.tweet_text(spark, root).where(F.col("user_id").isNotNull())
    per_user = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts"))
    total = posts.select(F.count(F.lit(1))).scalar()
    ranked = rank_all(per_user, [F.col("n_posts").desc(), F.col("user_id").asc()], k)
    return ranked.select(F.col("rnk").cast("int"), "user_id", "n_posts",
                         (F.col("n_posts") / total).cast("double").alias("share"))


HEAVIEST_USERS_SQL = """
WITH u AS (SELECT user_id, count(*) AS n_posts FROM tweet_text WHERE user_id IS NOT NULL
           GROUP BY user_id),
r AS (SELECT *, row_number() OVER (ORDER BY n_posts DESC, user_id) AS rnk FROM u)
SELECT CAST(rnk AS INTEGER) AS rnk, user_id, n_posts,
       n_posts / (SELECT count(*) FROM tweet_text WHERE user_id IS NOT NULL)::DOUBLE AS share
FROM r WHERE rnk <= 20
"""


def late_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts that arrived in a later shard than the one their posting time belongs to."""
    posts = tables.tweet_text(spark, root)
    late = posts.where(F.col("posted_at").isNotNull() & (F.col("posted_at") < shard_start("shard")))
    due = due_shard("posted_at")
    return late.select("post_id", "user_id", "shard", "posted_at", due.alias("due_shard"),
                       (F.col("shard") - due).cast("int").alias("delay"))


_SHARD_START_SQL = ("(TIMESTAMPTZ '2019-03-04 00:00:00+00' + "
                    "to_microseconds(CAST((shard - 1) AS BIGINT) * 561600000000))")
_DUE_SQL = ("CAST(floor((epoch_us(posted_at) - 1551657600000000) / 561600000000.0) AS INTEGER) + 1")

LATE_POSTS_SQL = f"""
SELECT post_id, user_id, shard, posted_at, {_DUE_SQL} AS due_shard, shard - ({_DUE_SQL}) AS delay
FROM tweet_text WHERE posted_at IS NOT NULL AND posted_at < {_SHARD_START_SQL}
"""


def shard_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source shard: rows, missing ids, empty texts, missing times, repeats, late rows.

    The rows' flags, without their texts, are shuffled once by post_id: the
    same partitioning serves the per-(post, shard) counts and the "seen in an
    earlier shard" test.
    """
    flags = tables.tweet_text(spark, root).select(
        "post_id", "shard",
        F.col("user_id").isNull().cast("int").alias("nu"),
        (F.col("text").isNull() | (F.col("text") == "")).cast("int").alias("et"),
        F.col("posted_at").isNull().cast("int").alias("nt"),
        F.coalesce(F.col("posted_at") < shard_start("shard"), F.lit(False)).cast("int").alias("lt")).repartition("post_id")
    per_post = flags.groupBy("post_id", "shard").agg(
        F.count(F.lit(1)).alias("n"), F.sum("nu").alias("nu"), F.sum("et").alias("et"),
        F.sum("nt").alias("nt"), F.sum("lt").alias("lt"))
    first = F.min("shard").over(Window.partitionBy("post_id"))
    marked = per_post.withColumn("seen", F.when(F.col("shard") > first, F.col("n")).otherwise(0))
    return marked.groupBy("shard").agg(
        F.sum("n").alias("n_rows"), F.sum("nu").alias("null_user"), F.sum("et").alias("empty_text"),
        F.sum("nt").alias("null_time"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_in_shard"),
        F.sum("seen").alias("seen_before"), F.sum("lt").alias("late"))


SHARD_QUALITY_REPORT_SQL = f"""
WITH f AS (SELECT shard, post_id, min(shard) OVER (PARTITION BY post_id) AS first, * EXCLUDE (shard, post_id)
           FROM tweet_text)
SELECT shard, count(*) AS n_rows, count(*) FILTER (WHERE user_id IS NULL) AS null_user,
       count(*) FILTER (WHERE text IS NULL OR text = '') AS empty_text,
       count(*) FILTER (WHERE posted_at IS NULL) AS null_time,
       count(*) - count(DISTINCT post_id) AS repeated_in_shard,
       count(*) FILTER (WHERE shard > first) AS seen_before,
       count(*) FILTER (WHERE posted_at < {_SHARD_START_SQL}) AS late
FROM f GROUP BY shard
"""

RETWEET_SHARE_PER_USER_SQL = f"""
SELECT user_id, count(*) AS n_posts,
       count(*) FILTER (WHERE regexp_matches(coalesce(text, ''), '^{tx.WHITESPACE_CHAR}*RT({tx.WHITESPACE_CHAR}|$)'))
         AS n_retweets,
       n_retweets / count(*)::DOUBLE AS share
FROM tweet_text WHERE user_id IS NOT NULL GROUP BY user_id
"""
