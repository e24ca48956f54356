"""Where retweets come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions import text as tx
from quillspark.functions.timeline import utc_day
from quillspark.plans.post_reports import DEDUPLICATE_POSTS_SQL, deduplicate_posts


def origins(posts: DataFrame) -> DataFrame:
    """``post_id, user_id, origin_id, origin_user_id`` for each retweet in ``posts``, which hold every post once.

    A retweet starts with the words ``RT @...``; the words after them are its quote.  Its
    origin is the latest post before it that consists of just these words and is no retweet itself
    (at equal times, the one with the largest id).  Both origin columns are NULL where there is none.

    Retweets and originals of one text meet in one sorted pass for each day; the
    latest original of the days before is added to the day as one more row.  So a text
    that everybody posts is dealt out by days.
    """
    worded = posts.withColumn("words", tx.words("text"))
    second = F.coalesce(F.get("words", F.lit(1)), F.lit(""))
    is_retweet = F.coalesce(F.get("words", F.lit(0)) == tx.RETWEET_MARKER, F.lit(False)) & second.startswith("@")
    quote = F.when(is_retweet, F.slice("words", 3, 1 << 30)).otherwise(F.col("words"))
    keyed = worded.select(
        "post_id", "user_id", "posted_at", is_retweet.alias("is_retweet"),
        F.when((F.size(quote) > 0) & F.col("posted_at").isNotNull(), F.sha2(F.array_join(quote, " "), 256)).alias("quote"))
    original = F.when(~F.col("is_retweet"), F.struct("posted_at", "post_id", "user_id"))
    events = (keyed.where(F.col("quote").isNotNull())
              .select("quote", utc_day("posted_at").alias("day"), F.unix_micros("posted_at").alias("at"),
                      original.alias("original"), F.when(F.col("is_retweet"), F.struct("post_id", "user_id")).alias("retweet")))

    days_before = Window.partitionBy("quote").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("quote", "day").agg(F.max("original").alias("latest"))
               .select("quote", "day", F.max("latest").over(days_before).alias("original"))
               .where(F.col("original").isNotNull())
               .select("quote", "day", F.unix_micros("original.posted_at").alias("at"), "original"))
    earlier = Window.partitionBy("quote", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (events.unionByName(carried, allowMissingColumns=True)
             .withColumn("origin", F.max("original").over(earlier)).where(F.col("retweet").isNotNull())
             .select("retweet.post_id", "retweet.user_id", F.col("origin.post_id").alias("origin_id"),
                     F.col("origin.user_id").alias("origin_user_id")))
    none = keyed.where(F.col("is_retweet") & F.col("quote").isNull()).select("post_id", "user_id")
    return found.unionByName(none, allowMissingColumns=True)


def retweet_origins(spark: SparkSession, root: str) -> DataFrame:
    """For each retweet, the latest earlier original post with the same text."""
    return origins(deduplicate_posts(spark, root))


RETWEET_ORIGINS_SQL = f"""
WITH d AS ({DEDUPLICATE_POSTS_SQL}),
w AS (SELECT post_id, user_id, posted_at,
             list_filter(regexp_split_to_array(coalesce(text, ''), '{tx.WHITESPACE}'), lambda x: x <> '') AS ws FROM d),
m AS (SELECT *, coalesce(ws[1] = 'RT' AND starts_with(ws[2], '@'), false) AS is_retweet FROM w),
r AS (SELECT post_id, user_id, posted_at, ws[3:] AS quote FROM m WHERE is_retweet),
o AS (SELECT post_id, user_id, posted_at, ws FROM m WHERE NOT is_retweet AND len(ws) > 0)
SELECT r.post_id, r.user_id, o.post_id AS origin_id, o.user_id AS origin_user_id
FROM r LEFT JOIN o ON o.ws = r.quote AND o.posted_at < r.posted_at
QUALIFY row_number() OVER (PARTITION BY r.post_id ORDER BY o.posted_at DESC NULLS LAST, o.post_id DESC) = 1
"""
