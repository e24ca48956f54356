"""Jobs that keep stored results, run again: made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quillspark.plans import approximate as ap
from quillspark.plans import intervals as iv
from quillspark.plans import keyword_table as kt
from quillspark.plans import post_reports as pr
from quillspark.plans import profile_variants as pv
from quillspark.sources import versions
from quillspark.sources.tables import SCHEMAS


def save(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


KEYWORD_ROWS = [(1, "a a b", 1, 1), (2, "c", 2, 2), (1, "b b", 3, 3), (3, None, 3, 4)]


def test_earlier_shard_can_be_merged_again(spark, scratch):
    root, store = save(spark, scratch, users_keywords=KEYWORD_ROWS), f"{scratch}/store"
    upto3 = [(1, "a", 2, 2), (1, "b", 3, 1), (2, "c", 1, 1)]
    for shard, want in ((3, upto3), (1, [(1, "a", 2, 1), (1, "b", 1, 2)]), (3, upto3), (2, [(1, "a", 2, 1), (1, "b", 1, 2), (2, "c", 1, 1)])):
        assert rows_of(pv.incremental_profile_merge(spark, root, shard, store), "user_id", "keyword", "cnt", "rnk") == want


def test_resume_returns_pending_users_once(spark, scratch):
    when = dt.datetime(2019, 3, 4)
    root = save(spark, scratch, users_keywords=KEYWORD_ROWS, id_ranges=[(1, 1, 1), (2, 2, 3), (3, None, None)],
                run_log=[(1, 1, "started", when), (1, 1, "done", when), (1, 2, "started", when)])
    out = f"{scratch}/out"
    earlier = spark.createDataFrame([(1, "a", 2, 1)], "user_id long, keyword string, cnt long, rnk int")
    earlier.write.parquet(f"{out}/profiles")
    for _ in range(2):
        assert rows_of(iv.resume_profiles(spark, root, out), "user_id", "keyword", "cnt", "rnk") == [(2, "c", 1, 1)]
    assert spark.read.parquet(f"{out}/profiles").count() == 2


def test_shard_without_posts_ends_empty(spark, scratch):
    posts = [("p", 1, "RT sail #sun", None, 1), ("q", None, None, None, 2)]
    root, store = save(spark, scratch, tweet_text=posts), f"{scratch}/store"
    for shard, want in ((1, [("p", 1, 1, "sail sun")]), (2, [("q", None, 2, "")]), (1, [("p", 1, 1, "sail sun")]), (7, [])):
        assert rows_of(pr.refresh_keyword_shard(spark, root, shard, store), "post_id", "user_id", "shard", "keywords") == want
    save(spark, scratch, tweet_text=posts[1:])
    assert pr.refresh_keyword_shard(spark, root, 1, store).collect() == []
    assert rows_of(versions.read_store(spark, store), "post_id") == [("q",)]


def test_profiles_from_interval_file_do_not_depend_on_size(spark, scratch):
    root = save(spark, scratch, users_keywords=KEYWORD_ROWS)
    for size in (1, 2, 2):
        found = iv.profiles_from_interval_file(spark, root, size, f"{scratch}/out")
        assert rows_of(found.drop("interval_id"), "user_id", "keyword", "cnt", "rnk") == rows_of(
            kt.user_profiles(spark, root), "user_id", "keyword", "cnt", "rnk")
        assert rows_of(found, "user_id", "interval_id") == [(1, 0), (1, 0), (2, 1 // size)]


def test_last_short_range_exists(spark, scratch):
    ids = spark.range(2001).select((F.col("id") * 3).alias("user_id"), F.lit("a").alias("keywords"),
                                   F.lit(1).alias("shard"), F.col("id").alias("load_seq"))
    ids.write.parquet(f"{scratch}/users_keywords.parquet")
    found = ap.approx_user_intervals(spark, scratch, 1000).orderBy("range_id").collect()
    sizes = [r["n_users"] for r in found]
    assert len(sizes) == 3 and sum(sizes) == 2001 and all(900 <= n <= 1100 for n in sizes[:-1]) and sizes[-1] >= 1


def test_loaded_table_and_activity(spark, scratch):
    day = dt.datetime(2019, 3, 5)
    root = save(spark, scratch, tweet_text=[("p", 1, "sail sail #sun", day, 1), ("q", None, "x", day, 1), ("r", 1, None, None, 2)])
    assert rows_of(pr.load_keyword_table(spark, root, f"{scratch}/out"), "user_id", "keywords") == [(1, ""), (1, "sail sail sun")]
    assert rows_of(spark.read.parquet(f"{scratch}/out/rejects"), "post_id") == [("q",)]
    assert rows_of(pr.user_activity_summary(spark, root), "user_id", "n_posts", "n_keywords", "n_distinct", "n_shards") == [(1, 2, 3, 2, 2)]


@pytest.mark.parametrize("k, want", [(1, [(1, "b")]), (3, [(1, "a"), (1, "b")])])
def test_profile_size_and_rendering(spark, scratch, k, want):
    root = save(spark, scratch, users_keywords=KEYWORD_ROWS)
    assert [r for r in rows_of(kt.top_k_keywords(spark, root, k), "user_id", "keyword") if r[0] == 1] == want
    assert rows_of(pv.render_profile_csv(spark, root), "user_id", "profile") == [(1, "[('b', 3), ('a', 2)]"), (2, "[('c', 1)]")]
