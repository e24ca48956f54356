"""The origin of a retweet is the latest earlier post with its text, also for a text that everybody posts."""

from __future__ import annotations

import datetime as dt
import random

from quillspark.plans.retweets import origins

SCHEMA = "post_id string, user_id long, text string, posted_at timestamp"


def at(minutes):
    return dt.datetime(2019, 3, 4, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def found(spark, rows):
    return sorted((tuple(r) for r in origins(spark.createDataFrame(rows, SCHEMA)).collect()), key=lambda r: r[0])


def by_search(rows):
    """Origins of plain rows, found by looking at every post for every retweet."""
    result = []
    for post_id, user, text, time in rows:
        words = (text or "").split()
        if words[:1] != ["RT"] or not words[1:2] or not words[1].startswith("@"):
            continue
        earlier = [(t, p, u) for p, u, x, t in rows if time and t and t < time and words[2:] and (x or "").split() == words[2:]]
        _, origin, author = max(earlier, key=lambda e: e[:2], default=(None, None, None))
        result.append((post_id, user, origin, author))
    return sorted(result)


def test_odd_retweets(spark):
    rows = [
        ("1", 1, "good  morning", at(0)), ("2", 2, "good\nmorning", at(0)), ("3", 3, "good morning", at(5)), ("4", 3, "Good morning", at(4)),
        ("a", 9, "RT @x: good morning", at(5)),   # equal times don't count; of two equal ones, the larger id
        ("b", None, " RT @x good\tmorning ", at(3000)),  # two days later
        ("c", 9, "RT @x: good morning", None), ("d", 9, "RT @x:", at(9)), ("e", 9, "RT @x: never said", at(9)),
        ("f", 9, "RT @y: RT @x: good morning", at(9)),  # quotes a retweet, which is no original
        ("g", 9, "RT good morning", at(9)), ("h", 9, "RT", at(9)), ("i", 9, None, at(9)), ("j", 9, "", at(1)),
    ]
    assert found(spark, rows) == [
        ("a", 9, "2", 2), ("b", None, "3", 3), ("c", 9, None, None), ("d", 9, None, None), ("e", 9, None, None), ("f", 9, None, None)]
    assert origins(spark.createDataFrame([], SCHEMA)).count() == 0


def test_random_posts_with_one_very_common_text(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(700):  # made-up posts
        text = rnd.choice(["hello"] * 4 + ["a b", "b a", "c"])
        rows.append((str(i), rnd.randrange(50), rnd.choice(["", "", "RT @u: "]) + text, at(rnd.randrange(400) * 15)))
    assert found(spark, rows) == by_search(rows)
