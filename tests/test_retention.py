"""Weekly retention on made-up posts, worked out by hand."""

from __future__ import annotations

import datetime as dt

from quillspark.plans.retention import weekly_retention_of
from quillspark.sources.tables import SCHEMAS


def test_users_count_again_when_they_return(spark):
    monday = dt.datetime(2019, 3, 4, tzinfo=dt.timezone.utc)

    def post(user, days, micros=0):
        return ("p", user, None, None if days is None else monday + dt.timedelta(days=days, microseconds=micros), 1)

    rows = [post(1, 0), post(1, 0), post(1, 15), post(2, 7, -1), post(2, 7), post(3, 7), post(3, 21), post(4, None), post(None, 3)]
    table = spark.createDataFrame(rows, SCHEMAS["tweet_text"])
    first, second = dt.date(2019, 3, 4), dt.date(2019, 3, 11)
    assert sorted(map(tuple, weekly_retention_of(table).collect())) == [
        (first, 0, 2, 2, 1.0), (first, 1, 2, 1, 0.5), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0), (second, 2, 1, 1, 1.0)]
    assert weekly_retention_of(table.where("false")).count() == 0
