"""Users of any span of days are estimated from daily summaries that only their own days' posts change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quillspark.plans import stored_users as st
from quillspark.sources import versions
from quillspark.sources.tables import SCHEMAS
from conftest import duck_for


def test_every_span_is_within_five_percent(spark, sf01, odd):
    for folder in (sf01, odd):
        got = {(r["last_day"], r["n_days"]): r["est"] for r in st.stored_user_sketches(spark, folder).collect()}
        want = {(day, n): users for day, n, users in duck_for(folder).execute(st.EXACT_USERS_IN_SPANS_SQL).fetchall()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_many_users_in_one_span(spark, scratch):
    # 60 days of 5,000 made-up users each, half of them new every day.
    rows = spark.range(60 * 5000).select(
        F.col("id").cast("string").alias("post_id"), (F.expr("id div 5000") * 2500 + F.col("id") % 5000).alias("user_id"),
        F.lit("x").alias("text"), F.timestamp_seconds(F.lit(1_551_700_000) + F.expr("id div 5000") * 86_400).alias("posted_at"))
    st.add_daily_users(rows, scratch)
    last = st.users_in_spans(spark, scratch).where("last_day = '2019-05-02'").collect()
    want = {1: 5000, 7: 20_000, 60: 152_500}
    assert {r["n_days"] for r in last} == want.keys()
    assert all(abs(r["est"] - want[r["n_days"]]) <= 0.05 * want[r["n_days"]] for r in last)


def test_new_posts_change_only_their_own_days(spark, scratch):
    def posts(*rows):
        return spark.createDataFrame([("p", user, None, day and dt.datetime(2019, 3, day, 12, tzinfo=dt.timezone.utc), 1)
                                      for user, day in rows], SCHEMAS["tweet_text"])

    def estimates():
        return {(r["last_day"].day, r["n_days"]): round(r["est"]) for r in st.users_in_spans(spark, scratch, (1, 2)).collect()}

    assert estimates() == {}
    st.add_daily_users(posts((None, 5), (7, None)), scratch)
    assert estimates() == {}
    st.add_daily_users(posts((1, 5), (2, 5), (1, 6), (3, 8)), scratch)
    first = versions.part_folders(spark, scratch)
    assert estimates() == {(5, 1): 2, (5, 2): 2, (6, 1): 1, (6, 2): 2, (8, 1): 1, (8, 2): 1}
    st.add_daily_users(posts((1, 6), (4, 6)), scratch)
    second = versions.part_folders(spark, scratch)
    assert {day for day in second if second[day] != first.get(day)} == {"2019-03-06"}
    assert estimates() == {(5, 1): 2, (5, 2): 2, (6, 1): 2, (6, 2): 3, (8, 1): 1, (8, 2): 1}
