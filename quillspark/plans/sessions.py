"""When users post: sessions, in batch and from what the continuous job has stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillspark.operators import posts as po
from quillspark.operators import sessions as se
from quillspark.sources import tables, versions

SLOT_SCHEMA = "user_id long, slot long, post_id string, first_at timestamp, last_at timestamp, day date"


def user_sessions(spark: SparkSession, root: str, pause_seconds: int = se.PAUSE_SECONDS) -> DataFrame:
    """Bursts of posts of each user, ended by a pause: ``user_id, started_at, ended_at, n_posts``.

    Posts without a user or a time are left out; repeated ones count once.
    """
    return se.sessions_of(se.post_slots(po.spread(tables.tweet_text(spark, root)), pause_seconds), pause_seconds)


def stored_sessions(spark: SparkSession, store: str, pause_seconds: int = se.PAUSE_SECONDS) -> DataFrame:
    """The same rows from the store that ``streaming.jobs.start_user_sessions`` keeps with this pause."""
    return se.sessions_of(versions.read_store(spark, store, SLOT_SCHEMA), pause_seconds)


USER_SESSIONS_SQL = """
WITH p AS (SELECT *, lag(posted_at) OVER (PARTITION BY user_id ORDER BY posted_at) AS before
           FROM tweet_text WHERE user_id IS NOT NULL AND posted_at IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR posted_at - before >= INTERVAL 30 MINUTE)
                OVER (PARTITION BY user_id ORDER BY posted_at) AS session_no FROM p)
SELECT user_id, min(posted_at) AS started_at, max(posted_at) AS ended_at, count(DISTINCT post_id) AS n_posts
FROM s GROUP BY user_id, session_no
"""
