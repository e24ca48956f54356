"""Operators on small made-up inputs: intervals, numbering, range joins,
profiles with the original quirks, bounded top-k and rendering."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quillspark.functions.render import render_profiles
from quillspark.operators import intervals as iv
from quillspark.operators import keywords as kw
from quillspark.operators.numbering import number_distinct
from quillspark.operators.ranges import range_matches
from quillspark.plans.intervals import bounded_top_keywords_of
from quillspark.plans.profile_variants import legacy_profiles_of

IDS = [-5, 2, 2, 3, 9, 10, 10, 100, 2147483647]


def _ids(spark):
    return spark.createDataFrame([(i,) for i in IDS], "user_id bigint")


def test_user_intervals_fixture(spark):
    got = sorted(tuple(r) for r in iv.user_intervals(_ids(spark), 3).collect())
    assert got == [(0, -5, 3, 3), (1, 9, 100, 3), (2, 2147483647, 2147483647, 1)]
    capped = sorted(tuple(r) for r in iv.user_intervals(_ids(spark), 3, max_intervals=2).collect())
    assert capped == [(0, -5, 3, 3), (1, 9, 100, 3)]


def test_page_past_the_end_has_null_bounds(spark):
    page = iv.user_page(_ids(spark), 9, 3)
    assert [tuple(r) for r in iv.page_bounds(page).collect()] == [(None, None, 0)]


def test_numbering_does_not_depend_on_partitions(spark):
    rnd = random.Random(1)
    ids = [rnd.choice([rnd.randint(-10**6, 10**6), rnd.randint(10**18, 9 * 10**18)]) for _ in range(5000)]
    df = spark.createDataFrame([(i,) for i in ids], "user_id bigint")
    want = {v: p for p, v in enumerate(sorted(set(ids)))}
    for n in (1, 3, 16):
        got = dict(number_distinct(df, "user_id", n_partitions=n).collect())
        assert got == want


def test_range_join_matches_brute_force(spark):
    rnd = random.Random(5)
    ranges = []
    for line in range(60):
        base = rnd.choice([rnd.randint(-1000, 1000), rnd.randint(10**15, 10**18), 0])
        ranges.append((line, base, base + rnd.choice([0, 1, 7, 300, 10**6, 10**12])))
    ranges += [(100, None, None), (101, 5, 1)]
    keys = [rnd.choice([rnd.randint(-1500, 1500), rnd.randint(10**15, 10**18 + 10**12)]) for _ in range(3000)]
    keys += [lo for _, lo, _ in ranges if lo is not None] + [hi for _, _, hi in ranges if hi is not None]
    rows = spark.createDataFrame(list(enumerate(keys)), "rid long, key long")
    rng = spark.createDataFrame(ranges, "line_no long, min_id long, max_id long")
    want = {(rid, line) for rid, k in enumerate(keys) for line, lo, hi in ranges
            if lo is not None and hi is not None and lo <= k <= hi}
    for limit in (10**9, 0):
        got = {(r["rid"], r["line_no"]) for r in
               range_matches(rows, rng, "key", broadcast_rows=limit).select("rid", "line_no").collect()}
        assert got == want
    semi = {r[0] for r in range_matches(rows, rng, "key", how="left_semi").select("rid").collect()}
    assert semi == {rid for rid, _ in want}
    anti = {r[0] for r in range_matches(rows, rng, "key", how="left_anti").select("rid").collect()}
    assert anti == set(range(len(keys))) - semi


def _profile_rows(spark):
    rows = [(1, 1, "a b a"), (1, 2, "b a c"), (2, 3, "x x y"), (3, 4, None), (3, 5, "z"),
            (4, 6, ""), (4, 7, ""), (5, 8, "l k j i h g"), (5, 9, "f e d c b a"),
            (6, 10, "Big_Data big"), (6, 11, "Big_Data Big_Deal")]
    return spark.createDataFrame(rows, "user_id bigint, load_seq bigint, keywords string")


def _as_dict(df):
    out = {}
    for r in df.orderBy("user_id", "rnk").collect():
        out.setdefault(r["user_id"], []).append((r["keyword"], r["cnt"]))
    return out


def test_profiles_fixture(spark):
    got = _as_dict(kw.profiles(_profile_rows(spark)))
    assert got[1] == [("a", 3), ("b", 2), ("c", 1)]
    assert got[2] == [("x", 2), ("y", 1)]
    assert got[3] == [("z", 1)]
    assert 4 not in got
    assert got[5] == [(c, 1) for c in "abcdefghij"]
    assert got[6] == [("Big_Data", 2), ("Big_Deal", 1), ("big", 1)]


def test_legacy_profiles_fixture(spark):
    got = _as_dict(legacy_profiles_of(_profile_rows(spark)))
    assert got[1] == [("a", 3), ("b", 2), ("c", 1)]
    assert got[2] == [("x", 1), ("x", 1), ("y", 1)]
    assert got[3] == [("None", 1), ("z", 1)]
    assert got[4] == [("", 2)]
    assert got[5] == [(c, 1) for c in "lkjihgfedc"]
    assert got[6] == [("Big_Data", 2), ("big", 1), ("Big_Deal", 1)]


def test_bounded_top_keywords_fixture(spark):
    rows = spark.createDataFrame([(1, 0, "a a a b b b z z"), (1, 1, "c c c d d d z z")],
                                 "user_id bigint, shard int, keywords string")
    got = _as_dict(bounded_top_keywords_of(rows, k=2))
    assert got[1] == [("a", 3), ("b", 3)]
    exact = _as_dict(kw.profiles(rows, k=2))
    assert exact[1] == [("z", 4), ("a", 3)]


def test_render_profile(spark):
    prof = spark.createDataFrame([(4, "don't", 2, 1), (4, "a", 1, 2), (5, 'q"x', 1, 1), (5, "t\tb", 1, 2)],
                                 "user_id bigint, keyword string, cnt bigint, rnk int")
    got = dict(render_profiles(prof).collect())
    assert got[4] == repr([("don't", 2), ("a", 1)])
    assert got[5] == repr([('q"x', 1), ("t\tb", 1)])


def test_merge_ranges_gives_disjoint_cover(spark):
    lines = spark.createDataFrame([(1, 1, 5), (2, 3, 8), (3, 9, 9), (4, 1, 5), (5, None, None), (6, 20, 30),
                                   (7, 21, 22)], "line_no bigint, min_id bigint, max_id bigint")
    got = sorted(tuple(r) for r in iv.merge_ranges(lines).collect())
    assert got == [(0, 1, 8, 3), (1, 9, 9, 1), (2, 20, 30, 2)]


def test_range_join_at_the_ends_of_the_long_range(spark):
    lo, hi = -(2**63), 2**63 - 1
    rng = spark.createDataFrame([(0, lo, -1), (1, 0, hi), (2, lo, hi)], "line_no long, min_id long, max_id long")
    keys = [lo, lo + 1, -1, 0, 1, hi - 1, hi]
    rows = spark.createDataFrame([(k,) for k in keys], "key long")
    got = sorted((r["key"], r["line_no"]) for r in range_matches(rows, rng, "key").collect())
    want = sorted([(k, 0 if k < 0 else 1) for k in keys] + [(k, 2) for k in keys])
    assert got == want
