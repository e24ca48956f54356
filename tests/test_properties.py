"""Laws that hold whatever the data: counts add up, intervals partition the
users, fused runs equal plain profiles, bounded counts never exceed exact
ones, and results do not depend on the number of shuffle partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from quillspark.functions.pieces import n_pieces
from quillspark.operators import intervals as iv
from quillspark.plans import intervals as ivp
from quillspark.plans import keyword_table as kt
from quillspark.sources import tables


def test_counts_sum_to_number_of_pieces(spark, sf01):
    total = tables.users_keywords(spark, sf01).agg(F.sum(n_pieces("keywords"))).first()[0]
    assert kt.keyword_counts(spark, sf01).agg(F.sum("cnt")).first()[0] == total


def test_intervals_partition_the_users(spark, sf01):
    rows = tables.users_keywords(spark, sf01)
    ids = sorted(r[0] for r in rows.select("user_id").distinct().collect())
    got = sorted(tuple(r) for r in iv.user_intervals(rows, 97).collect())
    assert [g[0] for g in got] == list(range(len(got)))
    assert sum(g[3] for g in got) == len(ids)
    for (i, lo, hi, n), nxt in zip(got, got[1:] + [None]):
        assert n == sum(1 for x in ids if lo <= x <= hi)
        assert nxt is None or hi < nxt[1]
        assert n == 97 or nxt is None


def test_fused_run_over_all_users_equals_profiles(spark, sf01):
    fused = ivp.batched_profiles(spark, sf01, size=100, iterations=1000).drop("interval_id")
    plain = kt.user_profiles(spark, sf01)
    assert sorted(fused.collect()) == sorted(plain.select(*fused.columns).collect())


def test_bounded_counts_never_exceed_exact_counts(spark, sf01):
    bounded = ivp.bounded_top_keywords(spark, sf01)
    exact = kt.keyword_counts(spark, sf01)
    over = bounded.join(exact.withColumnRenamed("cnt", "exact"), ["user_id", "keyword"])
    assert over.where(F.col("cnt") > F.col("exact")).count() == 0
    assert over.count() == bounded.count()


def test_profiles_do_not_depend_on_partitioning(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(kt.user_profiles(spark, sf01).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_keywords_are_non_empty_and_hold_no_space(spark, sf01):
    occ = kt.keyword_occurrences(spark, sf01)
    assert occ.where((F.col("keyword") == "") | F.col("keyword").contains(" ")).count() == 0


def test_bags_and_lists_hold_the_counts(spark, sf01):
    counts = {(r[0], r[1]): r[2] for r in kt.keyword_counts(spark, sf01).collect()}
    bags = {(u, k): c for u, bag in kt.keyword_bags(spark, sf01).collect() for k, c in bag.items()}
    assert bags == counts
    lists = kt.keyword_lists(spark, sf01).collect()
    flat = {}
    for r in lists:
        entries = [(e["keyword"], e["cnt"]) for e in r["keywords"]]
        assert entries == sorted(entries, key=lambda e: (-e[1], e[0]))
        assert r["n_keywords"] == len(entries)
        flat.update({(r["user_id"], k): c for k, c in entries})
    assert flat == counts
