"""Approximate statistics in bounded memory.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
relative standard deviation; percentiles and interval cut points use
``percentile_approx`` with an accuracy chosen from the allowed rank error;
frequent keywords and hashtags use merged Misra-Gries summaries
(``operators.sketches``).  Each keeps a fixed-size state per group and task,
so the memory does not grow with the input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.pieces import keyword_pieces
from quillspark.functions.timeline import utc_day
from quillspark.operators import posts as po
from quillspark.operators.ranges import range_matches
from quillspark.operators.ranking import rank_all
from quillspark.operators.sketches import frequent_items, quantile_accuracy
from quillspark.session import shared_root
from quillspark.sources import tables

# 1% relative standard deviation: an estimate off by 5% is a five-sigma event.
DISTINCT_RSD = 0.01
# Counters per partition summary; the undercount is at most total / 4001.
SUMMARY_COUNTERS = 4000


def approx_distinct_users_per_shard(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct posting users of each source shard."""
    posts = tables.tweet_text(spark, root)
    return (posts.groupBy("shard")
            .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("est")))


EXACT_DISTINCT_USERS_PER_SHARD_SQL = """
SELECT shard, CAST(count(DISTINCT user_id) AS DOUBLE) AS est FROM tweet_text GROUP BY shard
"""


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posting users per UTC day of posting."""
    posts = tables.tweet_text(spark, root).where(
        F.col("user_id").isNotNull() & F.col("posted_at").isNotNull())
    return (posts.groupBy(utc_day("posted_at").alias("day"))
            .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("est")))


EXACT_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(posted_at AS DATE) AS day, CAST(count(DISTINCT user_id) AS DOUBLE) AS est
FROM tweet_text WHERE user_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY 1
"""


def approx_heavy_keywords(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Keywords holding at least ``share`` of all keyword occurrences.

    Summaries of 4 / share counters fall short by less than a quarter of
    share * total, so reporting counts from 0.75 * share * total on reports
    every keyword at ``share`` and none below half of it.
    """
    rows = tables.users_keywords(spark, root)
    pieces = rows.select(F.explode(keyword_pieces("keywords")).alias("keyword"))
    est = frequent_items(pieces, "keyword", math.ceil(4 / share))
    return (est.where(F.col("est") >= F.lit(0.75 * share) * F.col("total"))
            .select(F.col("item").alias("keyword"), "est"))


EXACT_HEAVY_KEYWORDS_SQL = """
WITH p AS (SELECT unnest(string_split(keywords, ' ')) AS keyword FROM users_keywords
           WHERE keywords IS NOT NULL),
c AS (SELECT keyword, count(*) AS cnt FROM p WHERE keyword <> '' GROUP BY keyword)
SELECT keyword, CAST(cnt AS DOUBLE) AS est FROM c
WHERE cnt >= 0.001 * (SELECT sum(cnt) FROM c)
"""


def approx_top_hashtags(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """About the ``k`` most used hashtags with estimated counts."""
    posts = po.spread(tables.tweet_text(spark, root))
    tags = po.hashtag_tokens(posts, [])
    est = frequent_items(tags, "hashtag", SUMMARY_COUNTERS)
    top = rank_all(est, [F.col("est").desc(), F.col("item").asc()], k)
    return top.select(F.col("item").alias("hashtag"), "est")


def approx_user_intervals(spark: SparkSession, root: str, size: int = 200_000) -> DataFrame:
    """Id ranges of about ``size`` users each, cut at approximate quantiles.

    The distinct ids are written once; their number D fixes m = ceil(D / size)
    and the cut ranks size, 2*size, ...  ``percentile_approx`` finds the cut
    ids with a rank error of at most 5% of ``size``.  The m - 1 cut ids are the
    only values brought to the Spark driver.  Each id is then labelled with
    its range by the range join and the ranges are counted exactly.
    """
    shared_root(spark)
    ids = tables.users_keywords(spark, root).select("user_id").distinct().checkpoint(eager=True)
    stats = ids.agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("lo"),
                    F.max("user_id").alias("hi")).first()
    n = stats["n"]
    if n == 0:
        return spark.createDataFrame([], "range_id long, min_id long, max_id long, n_users long")
    m = max(1, math.ceil(n / size))
    cuts: list[int] = []
    if m > 1:
        probs = [i * size / n for i in range(1, m)]
        acc = quantile_accuracy(m, 0.05 * size / n)
        row = ids.agg(F.percentile_approx("user_id", probs, acc).alias("q")).first()
        cuts = sorted(set(int(v) for v in row["q"]))
    if cuts and cuts[-1] >= stats["hi"]:
        # The last range needs a user of its own: cut below the highest id.
        below = ids.where(F.col("user_id") < stats["hi"]).agg(F.max("user_id")).first()[0]
        cuts = sorted({c for c in cuts if c < stats["hi"]} | {below})
    bounds = [stats["lo"]] + [c + 1 for c in cuts]
    highs = cuts + [stats["hi"]]
    ranges = spark.createDataFrame([(i, lo, hi) for i, (lo, hi) in enumerate(zip(bounds, highs))],
                                   "range_no long, lo long, hi long")
    labelled = range_matches(ids, ranges, "user_id", lo="lo", hi="hi")
    counted = labelled.groupBy("range_no").agg(
        F.min("user_id").alias("min_id"), F.max("user_id").alias("max_id"),
        F.count(F.lit(1)).alias("n_users"))
    # At most m rows, so a window without partitioning is harmless here.
    order = Window.orderBy("min_id")
    return counted.select((F.row_number().over(order) - 1).cast("long").alias("range_id"),
                          "min_id", "max_id", "n_users")


def posts_per_user_percentiles(spark: SparkSession, root: str,
                               probs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate percentiles of the number of posts per user."""
    posts = tables.tweet_text(spark, root).where(F.col("user_id").isNotNull())
    per_user = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts"))
    acc = quantile_accuracy(len(probs), 0.0005)
    q = per_user.agg(F.percentile_approx("n_posts", list(probs), acc).alias("v"))
    pairs = q.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                                            F.col("v").alias("value"))).alias("z"))
    return pairs.select(F.col("z.p").cast("double").alias("p"), F.col("z.value").cast("long").alias("value"))
