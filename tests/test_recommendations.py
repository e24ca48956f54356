"""Recommended hashtags are new to the user and better than a list of the most popular ones."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from quillspark.plans import recommendations


def made_up_uses(n_users=300):
    """Made-up users of five circles, each with hashtags of its own, and some that all use; one is hidden for each user."""
    rnd = random.Random(8)
    uses, hidden = [], {}
    for user in range(n_users):
        own = [f"circle{user % 5}_{i}" for i in range(15)]
        tags = sorted(set(rnd.sample(own, 7) + rnd.sample([f"all{i}" for i in range(12)], 4)))
        hidden[user] = rnd.choice([t for t in tags if t in own])
        uses += [(user, t, rnd.randint(1, 4)) for t in tags if t != hidden[user]]
    return uses, hidden


def test_hidden_hashtags_are_found(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "BLOCK_HASHTAGS", 20)  # several blocks
    uses, hidden = made_up_uses()
    rows = recommendations.recommend(spark.createDataFrame(uses, "user_id long, hashtag string, cnt long")).collect()
    used, found = defaultdict(set), defaultdict(list)
    for user, tag, _ in uses:
        used[user].add(tag)
    for r in sorted(rows, key=lambda r: r["rnk"]):
        found[r["user_id"]].append(r)
    assert found.keys() == used.keys()
    for user, best in found.items():
        assert [r["rnk"] for r in best] == list(range(1, 11))
        assert len({r["hashtag"] for r in best} - used[user]) == 10
        assert [r["score"] for r in best] == sorted((r["score"] for r in best), reverse=True)
    popular = [t for t, _ in Counter(t for _, t, _ in uses).most_common()]
    by_popularity = sum(hidden[u] in [t for t in popular if t not in used[u]][:10] for u in used)
    by_factors = sum(hidden[u] in {r["hashtag"] for r in found[u]} for u in used)
    assert by_factors > 2 * by_popularity


def test_rare_hashtags_and_empty_tables(spark):
    uses = spark.createDataFrame([(1, "a", 1), (2, "a", 1), (3, "a", 2), (3, "b", 1), (4, "c", 1), (None, "a", 1)],
                                 "user_id long, hashtag string, cnt long")
    assert [(r["user_id"], r["hashtag"]) for r in recommendations.recommend(uses).collect()] == [(4, "a")]
    assert recommendations.recommend(uses.where("hashtag = 'b'")).collect() == []
    assert recommendations.recommend(uses.where("false")).collect() == []
