"""Exact neighbours when the best match hides behind a popular keyword."""

from __future__ import annotations

import random

from quillspark.plans import similar_users
from quillspark.plans.similar_users import similar_users_of


def test_neighbour_behind_popular_keyword(spark):
    # Made-up rows: 200 users with small ids share only "pop" with user 1000;
    # user 5000 shares "pop" and "rare" and must still be its best match.
    rows = [(i, "pop filler%d" % i) for i in range(1, 201)]
    rows += [(1000, "pop rare mine"), (5000, "pop rare other")]
    df = spark.createDataFrame([(u, k, 1, n) for n, (u, k) in enumerate(rows)],
                               "user_id bigint, keywords string, shard int, load_seq bigint")
    got = {(r["user_id"], r["rnk"]): (r["other_id"], r["common"]) for r in similar_users_of(df).collect()}
    assert got[(1000, 1)] == (5000, 2)
    assert got[(5000, 1)] == (1000, 2)
    # Ties at one shared keyword among the 200 go to the smallest ids.
    assert [got[(1000, r)][0] for r in range(2, 6)] == [1, 2, 3, 4]


def test_split_groups_and_equal_sets_match_all_pairs(spark, monkeypatch):
    # Made-up rows: few keywords, so that groups are split several times, and many users with equal sets.
    monkeypatch.setattr(similar_users, "DIRECT", 7)
    rnd = random.Random(3)
    sets = {u: {f"k{min(rnd.randrange(14), rnd.randrange(14))}" for _ in range(rnd.randint(1, 8))} for u in range(300)}
    rows = spark.createDataFrame([(u, " ".join(s), 1, u) for u, s in sets.items()],
                                 "user_id bigint, keywords string, shard int, load_seq bigint")
    want = set()
    for u, s in sets.items():
        scored = sorted((-len(s & t) / len(s | t), v, len(s & t)) for v, t in sets.items() if v != u and s & t)
        want |= {(u, r, v, c, -x) for r, (x, v, c) in enumerate(scored[:5], 1)}
    assert set(map(tuple, similar_users_of(rows).collect())) == want
