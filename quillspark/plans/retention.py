"""Whether users come back: posting in the weeks after a user's first one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.timeline import utc_day
from quillspark.sources import tables


def weekly_retention_of(posts: DataFrame) -> DataFrame:
    """``cohort_week, weeks_later, cohort_size, n_users, share`` for users grouped by the week of their first post.

    Weeks start on Monday 00:00 UTC.  Posts without a user or a time are left
    out.  A user's posts shrink to a set of weeks before they are shuffled.
    """
    weeks = (posts.where(F.col("user_id").isNotNull() & F.col("posted_at").isNotNull())
             .groupBy("user_id").agg(F.collect_set(F.trunc(utc_day("posted_at"), "week")).alias("weeks")))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("n_users"))
    # All users of a cohort post in its first week, so that row holds the size.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("n_users"))).over(Window.partitionBy("cohort_week"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_week", "weeks_later", "cohort_size", "n_users", (F.col("n_users") / F.col("cohort_size")).alias("share")))


def weekly_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the users who first posted in a week still post in each later week."""
    return weekly_retention_of(tables.tweet_text(spark, root))


WEEKLY_USER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', posted_at) AS DATE) AS week
           FROM tweet_text WHERE user_id IS NOT NULL AND posted_at IS NOT NULL),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size, count(*) AS n_users,
       count(*) / cohort_size AS share
FROM w JOIN f USING (user_id) JOIN s USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""
