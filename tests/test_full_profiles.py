"""Profiles over all shards count every post once, however often it was delivered."""

from __future__ import annotations

from quillspark.plans import full_profiles
from quillspark.plans.full_profiles import full_dataset_profiles, merge_deliveries


def test_records_without_id_stay_apart(spark):
    rows = [("1", 7, None), ("1", None, "a"), ("1", 7, "b"), ("", 7, "c"), ("", 7, "c"), (None, 8, "d"), ("2", None, "e")]
    merged = merge_deliveries(spark.createDataFrame(rows, "post_id string, user_id long, text string"))
    assert sorted(map(tuple, merged.collect()), key=repr) == [(7, "b"), (7, "c"), (7, "c"), (8, "d"), (None, "e")]


def test_repeated_deliveries_change_nothing(spark, scratch):
    # Made-up posts and records for this test.
    posts = [("1", 7, "red #fox", 1), ("2", 7, "red hen", 1), ("3", 8, None, 2)]
    lines = [("tweet_text_25/chunk-1.csv", 1, '4,8,"blue, jay"'), ("tweet_text_25/chunk-1.csv", 2, "5,none,lost"),
             ("tweet_text_26/chunk-1.csv", 1, "3,8,late text")]

    def run(name, posts, lines):
        (spark.createDataFrame(posts, "post_id string, user_id long, text string, shard int").selectExpr(
            "post_id", "user_id", "text", "CAST(NULL AS TIMESTAMP) AS posted_at", "shard").write.parquet(f"{scratch}/{name}/tweet_text.parquet"))
        (spark.createDataFrame(lines, "file_name string, line_no long, record string")
         .write.parquet(f"{scratch}/{name}/tweet_lines.parquet"))
        return sorted(map(tuple, full_dataset_profiles(spark, f"{scratch}/{name}", f"{scratch}/{name}/out").collect()))

    first = run("once", posts, lines)
    assert first == [(7, "fox", 1, 2), (7, "hen", 1, 3), (7, "red", 2, 1), (8, "blue", 1, 1), (8, "jay", 1, 2), (8, "late", 1, 3),
                     (8, "text", 1, 4)]
    again = [("tweet_text_27/chunk-1.csv", 1, "1,7,red #fox"), ("tweet_text_27/chunk-1.csv", 2, '4,8,"blue, jay"')]
    assert run("again", [*posts, ("2", 7, "red hen", 5)], lines + again) == first
    rejected = spark.read.parquet(f"{scratch}/once/out/parsed").where("status = 'quarantine'").collect()
    assert [(r["record"], bool(r["reason"])) for r in rejected] == [("5,none,lost", True)]
    assert spark.read.csv(f"{scratch}/once/out/profile_file").count() == 2


def test_more_posts_are_dealt_out_to_more_tasks(spark, scratch, monkeypatch):
    # Made-up posts for this test.
    monkeypatch.setattr(full_profiles, "POSTS_PER_TASK", 2)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    (spark.range(200).selectExpr("CAST(id AS STRING) AS post_id", "id AS user_id", "concat('word', id) AS text",
                                 "CAST(NULL AS TIMESTAMP) AS posted_at", "1 AS shard").write.parquet(f"{scratch}/tweet_text.parquet"))
    (spark.createDataFrame([("tweet_text_25/chunk-1.csv", 1, "1000,1,last")], "file_name string, line_no long, record string")
     .write.parquet(f"{scratch}/tweet_lines.parquet"))
    profiles = full_dataset_profiles(spark, scratch, f"{scratch}/out")
    assert profiles.count() == 201
    assert len(profiles.inputFiles()) > 50
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
