"""Sessions equal a plain loop over sorted posts, in batch and as a stream with late posts."""

from __future__ import annotations

import datetime as dt
import random

from quillspark.operators import sessions as se
from quillspark.plans.sessions import stored_sessions
from quillspark.sources import versions
from quillspark.sources.tables import SCHEMAS
from quillspark.streaming import jobs

START = dt.datetime(2019, 3, 4, 23, tzinfo=dt.timezone.utc)


def at(minutes, micros=0):
    return START + dt.timedelta(minutes=minutes, microseconds=micros)


def post(post_id, user, time, shard=1):
    return (post_id, user, None, time, shard)


def by_loop(rows, pause=dt.timedelta(minutes=30)):
    """Sessions of plain rows, found one post after the other."""
    found = []
    for _, user, time, post_id in sorted((r[1], r[1], r[3], r[0]) for r in rows if r[1] is not None and r[3] is not None):
        if found and found[-1][0] == user and time - found[-1][2] < pause:
            found[-1][2] = time
            found[-1][3].add(post_id)
        else:
            found.append([user, time, time, {post_id}])
    return sorted((user, first, last, len(ids)) for user, first, last, ids in found)


def plain(sessions):
    rows = sessions.select("user_id", "started_at", "ended_at", "n_posts").collect()
    return sorted((r[0], r[1].astimezone(dt.timezone.utc), r[2].astimezone(dt.timezone.utc), r[3]) for r in rows)


def test_a_gap_of_exactly_the_pause_ends_a_session(spark):
    rows = [post("a", 1, at(0)), post("b", 1, at(30)), post("c", 1, at(60, -1)), post("c", 1, at(60, -1)), post("c", 1, at(61)),
            post("d", None, at(1)), post("e", 1, None)]
    posts = spark.createDataFrame(rows, SCHEMAS["tweet_text"])
    assert plain(se.sessions_of(se.post_slots(posts))) == [(1, at(0), at(0), 1), (1, at(30), at(61), 2)]
    assert plain(se.sessions_of(se.post_slots(posts.where("false")))) == []


def test_random_posts_equal_a_plain_loop(spark):
    rnd = random.Random(3)
    # Made-up posts; user 0 writes most of them, and some ids come back at another time.
    rows = [post(str(rnd.randrange(900)), rnd.choice([0, 0, 0, 1, 2, 3, None]), at(rnd.randrange(9000), rnd.randrange(3))) for _ in range(1000)]
    posts = spark.createDataFrame(rows, SCHEMAS["tweet_text"])
    for minutes in (7, 30):
        got = plain(se.sessions_of(se.post_slots(posts, minutes * 60), minutes * 60))
        assert got == by_loop(rows, dt.timedelta(minutes=minutes))


def test_a_late_post_joins_two_stored_sessions(spark, scratch):
    land, store, ckpt = f"{scratch}/land", f"{scratch}/store", f"{scratch}/ckpt"
    deliveries = [
        [post("a", 1, at(0)), post("b", 1, at(50)), post("x", 2, at(4000))],
        [post("b", 1, at(50), 2), post("c", 1, at(9000), 2)],  # one post again, one of another day
        [post("late", 1, at(25), 3)],
    ]
    assert stored_sessions(spark, store).count() == 0
    seen, folders = [], {}
    for number, rows in enumerate(deliveries):
        seen += rows
        spark.createDataFrame(rows, SCHEMAS["tweet_text"]).write.parquet(f"{land}/{number:05d}")
        jobs.start_user_sessions(jobs.read_stream(spark, land, "tweet_text"), store, ckpt).awaitTermination()
        assert plain(stored_sessions(spark, store)) == by_loop(seen)
        before, folders = folders, versions.part_folders(spark, store)
    assert (1, at(0), at(50), 3) in plain(stored_sessions(spark, store))
    assert {day for day in folders if folders[day] != before.get(day)} == {"2019-03-04"}
