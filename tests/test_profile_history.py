"""The history of profiles equals profiles computed anew after every shard."""

from __future__ import annotations

import random
from collections import Counter

from quillspark.plans.profile_history import profile_history_of
from quillspark.sources.tables import SCHEMAS


def history(spark, rows, k):
    table = spark.createDataFrame([(user, text, shard, i) for i, (user, text, shard) in enumerate(rows)], SCHEMAS["users_keywords"])
    return sorted(map(tuple, profile_history_of(table, k).collect()), key=str)


def test_a_keyword_that_leaves_and_returns_has_two_stays(spark):
    rows = [(1, "b", 2), (1, "a a", 4), (2, "z", 5), (1, "b b", 7), (1, None, 8), (1, "a", 9)]
    assert history(spark, rows, 1) == [(1, "a", 4, 7), (1, "a", 9, None), (1, "b", 2, 4), (1, "b", 7, 9), (2, "z", 5, None)]
    assert history(spark, rows, 2) == [(1, "a", 4, None), (1, "b", 2, None), (2, "z", 5, None)]
    assert history(spark, [], 2) == []


def test_every_shard_shows_the_profile_of_its_time(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), " ".join(rnd.choices("abcdefghij", k=rnd.randrange(5))), rnd.choice([1, 2, 3, 5, 8, 9, 12])) for _ in range(150)]
    stays = history(spark, rows, 3)
    for shard in sorted({r[2] for r in rows}):
        for user in (1, 2, 3):
            counts = Counter(k for u, text, s in rows if u == user and s <= shard for k in text.split())
            top = {k for k, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:3]}
            assert {k for u, k, first, until in stays if u == user and first <= shard and (until is None or until > shard)} == top
    ends = [(u, k, until) for u, k, _, until in stays]
    assert not {(u, k, first) for u, k, first, _ in stays} & set(ends)  # no stay is cut in two
