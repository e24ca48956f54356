"""Estimates stay within their stated error of the exact values."""

from __future__ import annotations

import math

from quillspark.plans import approximate as ap
from conftest import duck_for


def test_distinct_users_per_shard(spark, sf01):
    got = dict(ap.approx_distinct_users_per_shard(spark, sf01).collect())
    want = dict(duck_for(sf01).execute(ap.EXACT_DISTINCT_USERS_PER_SHARD_SQL).fetchall())
    assert got.keys() == want.keys()
    for s, n in want.items():
        assert abs(got[s] - n) <= 0.05 * n


def test_daily_active_users(spark, sf01):
    got = dict(ap.approx_daily_active_users(spark, sf01).collect())
    want = dict(duck_for(sf01).execute(ap.EXACT_DAILY_ACTIVE_USERS_SQL).fetchall())
    assert got.keys() == want.keys()
    for d, n in want.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_heavy_keywords(spark, sf01):
    con = duck_for(sf01)
    counts = dict(con.execute(
        "WITH p AS (SELECT unnest(string_split(keywords, ' ')) AS k FROM users_keywords) "
        "SELECT k, count(*) FROM p WHERE k <> '' GROUP BY k").fetchall())
    total = sum(counts.values())
    got = dict(ap.approx_heavy_keywords(spark, sf01).collect())
    for k, c in counts.items():
        if c >= 0.001 * total:
            assert k in got
    for k, est in got.items():
        assert counts[k] >= 0.0005 * total
        assert abs(est - counts[k]) <= 0.0005 * total


def test_top_hashtags(spark, sf01):
    from quillspark.plans.post_text import _HASHTAG_LIST_SQL
    con = duck_for(sf01)
    counts = dict(con.execute(
        f"WITH t AS (SELECT unnest({_HASHTAG_LIST_SQL}) AS h FROM tweet_text) "
        f"SELECT h, count(*) FROM t GROUP BY h").fetchall())
    total = sum(counts.values())
    c100 = sorted(counts.values(), reverse=True)[99]
    got = dict(ap.approx_top_hashtags(spark, sf01).collect())
    assert len(got) <= 100
    for h, est in got.items():
        assert abs(est - counts[h]) <= 0.001 * total
        assert counts[h] >= c100 - 0.002 * total
    for h, c in counts.items():
        if c > c100 + 0.002 * total:
            assert h in got


def test_user_intervals_from_quantiles(spark, sf01):
    size = 100
    got = sorted(tuple(r) for r in ap.approx_user_intervals(spark, sf01, size=size).collect())
    ids = sorted(r[0] for r in duck_for(sf01).execute(
        "SELECT DISTINCT user_id FROM users_keywords").fetchall())
    assert len(got) == math.ceil(len(ids) / size)
    assert [g[0] for g in got] == list(range(len(got)))
    assert sum(g[3] for g in got) == len(ids)
    prev = None
    for rid, lo, hi, n in got:
        assert lo in ids and hi in ids and lo <= hi
        assert n == sum(1 for i in ids if lo <= i <= hi)
        assert prev is None or lo > prev
        prev = hi
        if rid < len(got) - 1:
            assert 0.9 * size <= n <= 1.1 * size
        else:
            assert n >= 1


def test_posts_per_user_percentiles(spark, sf01):
    per_user = sorted(r[0] for r in duck_for(sf01).execute(
        "SELECT count(*) FROM tweet_text WHERE user_id IS NOT NULL GROUP BY user_id").fetchall())
    u = len(per_user)
    got = dict(ap.posts_per_user_percentiles(spark, sf01).collect())
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for p, v in got.items():
        assert v in per_user
        ranks = [i + 1 for i, x in enumerate(per_user) if x == v]
        assert any(abs(r - p * u) <= 0.001 * u for r in ranks)
