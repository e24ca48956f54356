"""Streaming jobs over made-up deliveries, stopped and restarted from their
checkpoints: nothing is lost or repeated, and in-place tables end equal to
the batch result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quillspark.operators import keywords as kw
from quillspark.operators import posts as po
from quillspark.sources import versions
from quillspark.sources.tables import SCHEMAS
from quillspark.streaming import jobs


def _land(spark, folder, i, rows, table):
    spark.createDataFrame(rows, SCHEMAS[table]).repartition(3).write.parquet(f"{folder}/{i:05d}")


def _posts(shard, n):
    import datetime as dt
    t = dt.datetime(2019, 3, 4, tzinfo=dt.timezone.utc) + dt.timedelta(days=6.5 * (shard - 1))
    # Made-up posts.
    return [(f"{shard}-{i}", i % 3, f"RT @x: post {i} #tag{i % 2} http://h/{i}", t, shard) for i in range(n)]


def test_keyword_extraction_restart_loses_and_repeats_nothing(spark, scratch):
    land, out, ckpt = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ckpt"
    deliveries = [_posts(1, 5), _posts(2, 4), _posts(3, 6)]
    _land(spark, land, 0, deliveries[0], "tweet_text")
    jobs.start_keyword_extraction(jobs.read_stream(spark, land, "tweet_text"), out, ckpt).awaitTermination()
    for i in (1, 2):
        _land(spark, land, i, deliveries[i], "tweet_text")
    jobs.start_keyword_extraction(jobs.read_stream(spark, land, "tweet_text"), out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(
        "post_id", "user_id", F.col("shard").cast("int"), "keywords").collect())
    batch = spark.createDataFrame([r for d in deliveries for r in d], SCHEMAS["tweet_text"])
    want = sorted(tuple(r) for r in po.extract_keywords(batch).collect())
    assert got == want


def test_running_counts_and_profiles_equal_batch(spark, scratch):
    land = f"{scratch}/land"
    counts, profiles, ckpt = f"{scratch}/counts", f"{scratch}/profiles", f"{scratch}/ckpt"
    # Made-up keyword rows.
    rows = [(u % 4, " ".join(f"k{(u * j) % 7}" for j in range(1, 6)), 1, u) for u in range(40)]
    for i, part in enumerate((rows[:15], rows[15:30])):
        _land(spark, land, i, part, "users_keywords")
    jobs.start_top_keywords(jobs.read_stream(spark, land, "users_keywords"), counts, profiles,
                            ckpt).awaitTermination()
    _land(spark, land, 2, rows[30:], "users_keywords")
    jobs.start_top_keywords(jobs.read_stream(spark, land, "users_keywords"), counts, profiles,
                            ckpt).awaitTermination()
    batch = spark.createDataFrame(rows, SCHEMAS["users_keywords"])
    want_counts = sorted(tuple(r) for r in kw.keyword_counts(batch).collect())
    got_counts = sorted(tuple(r) for r in versions.read_store(spark, counts).select("user_id", "keyword", "cnt").collect())
    assert got_counts == want_counts
    want_prof = sorted(tuple(r) for r in kw.profiles(batch).collect())
    got_prof = sorted(tuple(r) for r in versions.read_store(spark, profiles).select(
        "user_id", "keyword", "cnt", "rnk").collect())
    assert got_prof == want_prof


def test_open_hours_are_kept_in_few_parts(spark, scratch):
    _land(spark, f"{scratch}/land", 0, _posts(1, 4), "tweet_text")
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "40")
    try:
        query = jobs.start_windowed_hashtag_counts(jobs.read_stream(spark, f"{scratch}/land", "tweet_text"),
                                                   f"{scratch}/out", f"{scratch}/ckpt")
        query.awaitTermination()
        assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, before)
    assert {p["stateOperators"][0]["numShufflePartitions"] for p in query.recentProgress} == {jobs.STATE_PARTITIONS}


def test_first_arrival_is_the_smallest_shard_of_its_batch(spark, scratch):
    land, out, ckpt = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ckpt"
    _land(spark, land, 0, [("a", 1, "x", None, 5), ("a", 1, "x", None, 3), ("b", 1, "x", None, 4)], "tweet_text")
    jobs.start_dedup_posts(jobs.read_stream(spark, land, "tweet_text"), out, ckpt).awaitTermination()
    _land(spark, land, 1, [("a", 1, "x", None, 1), ("c", 1, "x", None, 2), ("b", 1, "x", None, 9)], "tweet_text")
    jobs.start_dedup_posts(jobs.read_stream(spark, land, "tweet_text"), out, ckpt).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(out).select("post_id", "first_shard").collect()))
    assert got == [("a", 3), ("b", 4), ("c", 2)]


def test_stopped_upsert_changes_nothing_and_can_be_repeated(spark, scratch, monkeypatch):
    store = f"{scratch}/store"
    rows = spark.createDataFrame([(1, "a", 1, 0), (2, "b", 1, 1)], "user_id long, keyword string, cnt long, bucket int")
    more = spark.createDataFrame([(1, "a", 5, 0)], rows.schema)
    jobs.upsert_partitions(rows, store, ["user_id", "keyword"], "bucket")
    with monkeypatch.context() as stop:
        stop.setattr(versions, "_publish", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.upsert_partitions(more, store, ["user_id", "keyword"], "bucket")
    assert sorted(map(tuple, versions.read_store(spark, store).collect())) == [(1, "a", 1, 0), (2, "b", 1, 1)]
    for _ in range(2):
        jobs.upsert_partitions(more, store, ["user_id", "keyword"], "bucket")
    assert sorted(map(tuple, versions.read_store(spark, store).collect())) == [(1, "a", 5, 0), (2, "b", 1, 1)]
