"""Sessions: bursts of posts of one user, ended by a pause.

Time is cut into slots as long as the pause.  All posts of a user in one slot are
less than a pause apart, so they belong to one session.  A session is therefore a
run of slots, and only the first and last posting time of each slot are needed to
find it: however much a user posts, no task sorts more rows of one user than the
time span has slots.

Slots merge: adding posts again, or in another order, gives the same slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 30 * 60


def post_slots(posts: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """``user_id, slot, post_id, first_at, last_at`` of posts with a user and a time; ``slot`` is its start in microseconds."""
    micros = F.unix_micros("posted_at")
    timed = posts.where(F.col("user_id").isNotNull() & F.col("posted_at").isNotNull())
    return merge_slots(timed.select("user_id", (micros - F.pmod(micros, F.lit(pause_seconds * 1_000_000))).alias("slot"), "post_id",
                                    F.col("posted_at").alias("first_at"), F.col("posted_at").alias("last_at")))


def merge_slots(slots: DataFrame, *also: str) -> DataFrame:
    """One row per user, slot and post (and the columns ``also``) from rows that may repeat."""
    return (slots.groupBy("user_id", "slot", "post_id", *also)
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")))


def sessions_of(slots: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """``user_id, started_at, ended_at, n_posts`` from the rows of ``post_slots`` with the same pause.

    Two posts less than the pause apart share a session; a gap of exactly the pause ends it.
    ``n_posts`` counts different post ids.
    """
    by_time = Window.partitionBy("user_id").orderBy("slot")
    gap = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(by_time))
    starts = (slots.groupBy("user_id", "slot").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
              .withColumn("start", F.when(gap < pause_seconds * 1_000_000, None).otherwise(F.col("first_at")))
              .select("user_id", "slot", F.last("start", ignorenulls=True).over(by_time).alias("started_at")))
    return (slots.join(starts, ["user_id", "slot"]).groupBy("user_id", "started_at")
            .agg(F.max("last_at").alias("ended_at"), F.count_distinct("post_id").alias("n_posts")))
