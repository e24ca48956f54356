"""Hand-worked cases of continuous jobs, each stopped and restarted between deliveries, and of the job from files to files."""

from __future__ import annotations

import datetime as dt
import os

from quillspark.plans.post_reports import keywords_from_files
from quillspark.sources import files, versions
from quillspark.sources.tables import SCHEMAS
from quillspark.streaming import jobs


def at(day, hour=12, minute=0):
    return dt.datetime(2019, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def deliver(spark, scratch, table, deliveries, start):
    """Land one delivery after the other; after each, ``start`` the job anew from its checkpoint."""
    for number, rows in enumerate(deliveries):
        spark.createDataFrame(rows, SCHEMAS[table]).write.parquet(f"{scratch}/land/{number:05d}")
        start(jobs.read_stream(spark, f"{scratch}/land", table), f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()


def test_late_hashtags_count_until_their_hour_is_final(spark, scratch):
    deliver(spark, scratch, "tweet_text", [
        [("1", 1, "#early", at(10, 12, 10), 1)],  # from now on, hours that end by 12:10 on the 8th are final
        [("2", 1, "#late #late", at(8, 12, 5), 2), ("3", 1, "#toolate", at(8, 11, 50), 2), ("4", 1, "#untimed", None, 2)],
        [("5", 1, "no hashtag", at(20), 3)],      # makes every hour before final
    ], jobs.start_windowed_hashtag_counts)
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert sorted((r["window_start"].astimezone(dt.timezone.utc), r["hashtag"], r["cnt"]) for r in rows) == [
        (at(8), "late", 2), (at(10), "early", 1)]


def test_raw_records_are_accepted_or_set_aside_once(spark, scratch):
    # Made-up records, some of them damaged.
    name = "tweet_text_25/chunk-1.csv"
    deliver(spark, scratch, "tweet_lines", [
        [(name, 1, "id,user_id,text"), (name, 2, '1,7,"a, ""b"""')],
        [(name, 3, "2,1.5e9,x"), (name, 4, "3,8,"), (name, 5, "4,9")],
    ], jobs.start_post_ingest)
    rows = spark.read.parquet(f"{scratch}/out").orderBy("line_no").collect()
    assert [(r["line_no"], r["status"], r["user_id"], r["text"]) for r in rows if r["status"] == "accepted"] == [
        (2, "accepted", 7, 'a, "b"'), (4, "accepted", 8, None)]
    assert [(r["line_no"], r["record"]) for r in rows if r["status"] == "quarantine"] == [
        (1, "id,user_id,text"), (3, "2,1.5e9,x"), (5, "4,9")]


def test_late_posts_update_the_users_of_their_day(spark, scratch):
    deliver(spark, scratch, "tweet_text", [
        [("1", 1, "x", at(4), 1), ("2", 1, "x", at(4, 23, 59), 1), ("3", 2, "x", at(30), 1)],
        [("4", 5, "x", at(4, 0), 9), ("1", 1, "x", at(4), 9), ("5", None, "x", at(5), 9), ("6", 6, "x", None, 9)],
    ], jobs.start_daily_active_users)
    rows = versions.read_store(spark, f"{scratch}/out").collect()
    assert sorted((r["day"].day, r["n_users"]) for r in rows) == [(4, 2), (30, 1)]


def test_running_keyword_counts(spark, scratch):
    deliver(spark, scratch, "users_keywords", [
        [(1, "a b a", 1, 1), (2, " a  c", 1, 2)],
        [(1, "b", 2, 3), (3, None, 2, 4), (2, "", 2, 5)],
    ], jobs.start_keyword_counts)
    rows = versions.read_store(spark, f"{scratch}/out").collect()
    assert sorted((r["user_id"], r["keyword"], r["cnt"]) for r in rows) == [(1, "a", 2), (1, "b", 2), (2, "a", 1), (2, "c", 1)]


def test_keyword_files_from_post_files(spark, scratch):
    def land(folder, shard, text):
        os.makedirs(f"{scratch}/{folder}/tweet_text_{shard}")
        with open(f"{scratch}/{folder}/tweet_text_{shard}/chunk-1.csv", "w", newline="") as file:
            file.write(text)

    land("first", 3, '1,7,"good,\nmorning #a_b"\n2,zz,RT @x: hi\n')
    land("first", 4, "3,8,old\n")
    land("second", 4, "3,8,new\n")
    rows = keywords_from_files(spark, f"{scratch}/first", f"{scratch}/out").collect()
    assert {(r["shard"], r["user_id"], r["keywords"]) for r in rows} == {(3, 7, "good morning a_b"), (3, None, "hi"), (4, 8, "old")}
    keywords_from_files(spark, f"{scratch}/second", f"{scratch}/out")
    kept = (spark.read.schema("user_id bigint, keywords string").options(**files.CSV_OPTIONS)
            .csv(f"{scratch}/out/keyword_files").collect())
    assert {(r["shard"], r["user_id"], r["keywords"]) for r in kept} == {(3, 7, "good morning a_b"), (3, None, "hi"), (4, 8, "new")}
