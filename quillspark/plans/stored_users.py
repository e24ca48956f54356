"""Distinct posting users of any span of days, from one small stored summary per day.

A summary is a HyperLogLog sketch of at most 16 KB.  Summaries of several days merge
into one that counts a user once, and adding a post again leaves its day's summary
as it is.  So posts are read once, when they arrive, and a delivery changes only the
summaries of the days that it holds posts of.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.timeline import utc_day
from quillspark.session import new_output_dir
from quillspark.sources import tables, versions

#: 2^14 registers: a relative standard error of 0.8 %, so 5 % is six times that.
LOG_REGISTERS = 14
SPANS = (1, 7, 60)
SKETCH_SCHEMA = "day date, users binary"


def add_daily_users(posts: DataFrame, store: str) -> None:
    """Add the users of ``posts`` to the summaries of their UTC days; posts without a user or a time are left out."""
    timed = posts.where(F.col("user_id").isNotNull() & F.col("posted_at").isNotNull())
    fresh = timed.groupBy(utc_day("posted_at").alias("day")).agg(F.hll_sketch_agg("user_id", LOG_REGISTERS).alias("users"))
    versions.merge_parts(fresh, store, "day", lambda rows: rows.groupBy("day").agg(F.hll_union_agg("users").alias("users")))


def users_in_spans(spark: SparkSession, store: str, spans: Sequence[int] = SPANS) -> DataFrame:
    """``last_day, n_days, est``: users who posted on ``last_day`` or the ``n_days - 1`` days before it.

    One row for every stored day and every length in ``spans``.  Each summary is handed to the
    spans that it falls in and merged there, within the tasks first.
    """
    days = versions.read_store(spark, store, SKETCH_SCHEMA)
    lengths = F.explode(F.array(*[F.lit(n) for n in spans]))
    reached = (days.withColumn("n_days", lengths)
               .withColumn("last_day", F.explode(F.expr("sequence(day, date_add(day, n_days - 1))"))))
    return (reached.join(days.select(F.col("day").alias("last_day")), "last_day", "left_semi")
            .groupBy("last_day", "n_days")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("est")))


def stored_user_sketches(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add all posts to ``store`` (a new one by default) and answer spans of 1, 7 and 60 days from it."""
    store = store or new_output_dir(spark, "daily_users")
    add_daily_users(tables.tweet_text(spark, root), store)
    return users_in_spans(spark, store)


EXACT_USERS_IN_SPANS_SQL = """
WITH p AS (SELECT DISTINCT CAST(posted_at AS DATE) AS day, user_id FROM tweet_text
           WHERE user_id IS NOT NULL AND posted_at IS NOT NULL),
d AS (SELECT DISTINCT day AS last_day, n_days FROM p, (VALUES (1), (7), (60)) s(n_days))
SELECT last_day, n_days, CAST(count(DISTINCT user_id) AS DOUBLE) AS est
FROM d JOIN p ON day BETWEEN last_day - (n_days - 1) AND last_day GROUP BY last_day, n_days
"""
