"""File sources and sinks: post CSV files, keyword files, interval files,
profile files, as round trips through a fresh folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quillspark.functions import text as tx
from quillspark.functions.render import render_profiles
from quillspark.sources import files

# Made-up post records: quoted comma, quote and line break; backslash and an
# extra field; empty text; too few fields; an id that is not a number.
POSTS = '1,7,"a, ""b""\nc"\r\n2,8,x\\y,extra\r\n3,9,\r\n4,9\r\n5,zz,t\r\n'


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_post_csv_fixture(spark, scratch, line_end):
    folder = os.path.join(scratch, "tweet_text_3")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", newline="") as f:
        f.write(POSTS.replace("\r\n", line_end))
    parsed = files.read_post_csv(spark, f"{scratch}/tweet_text_*/*.csv", line_sep=line_end)
    rows = {r["post_id"]: r for r in parsed.collect()}
    assert {p for p, r in rows.items() if r["reason"] is None} == {"1", "2", "3"}
    assert rows["4"]["reason"] is not None and rows["5"]["reason"] is not None
    assert all(r["shard"] == 3 for r in rows.values())
    kws = dict(parsed.where("reason IS NULL")
               .select("user_id", tx.keyword_string("text").alias("k")).collect())
    assert kws == {7: "a b c", 8: "x y", 9: ""}


def test_keyword_files_replace_only_their_shards(spark, scratch):
    first = spark.createDataFrame([(1, 10, "a b"), (2, 11, "c")], "shard int, user_id bigint, keywords string")
    files.write_keyword_files(first, f"{scratch}/kw")
    again = spark.createDataFrame([(2, 12, "d")], "shard int, user_id bigint, keywords string")
    files.write_keyword_files(again, f"{scratch}/kw")
    back = spark.read.schema("user_id bigint, keywords string").options(**files.CSV_OPTIONS).csv(f"{scratch}/kw")
    assert sorted(tuple(r) for r in back.select("shard", "user_id", "keywords").collect()) == [
        (1, 10, "a b"), (2, 12, "d")]


def test_interval_file_round_trip_skips_empty_pairs(spark, scratch):
    iv = spark.createDataFrame([(1, 9, 100, 3), (0, -5, 3, 3), (2, None, None, 0)],
                               "interval_id long, min_id long, max_id long, n_users long")
    files.write_interval_file(iv, f"{scratch}/iv")
    back = files.read_interval_file(spark, f"{scratch}/iv")
    assert sorted(tuple(r) for r in back.collect()) == [(-5, 3), (9, 100)]


def test_profile_csv_record(spark, scratch):
    prof = spark.createDataFrame([(4, "don't", 2, 1), (4, "a", 1, 2)],
                                 "user_id bigint, keyword string, cnt bigint, rnk int")
    files.write_csv(render_profiles(prof).coalesce(1), f"{scratch}/p")
    part = [f for f in os.listdir(f"{scratch}/p") if f.endswith(".csv")][0]
    with open(f"{scratch}/p/{part}") as f:
        assert f.read().strip() == '4,"[(""don\'t"", 2), (\'a\', 1)]"'
