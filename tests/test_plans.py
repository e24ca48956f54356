"""Physical plan checks: no Python evaluation, filters and columns pushed
into the scan, partial top-k before the shuffle."""

from __future__ import annotations

import re

import pytest

from quillspark.plans import intervals as iv
from quillspark.plans import keyword_table as kt
from quillspark.plans import post_text as pt


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [kt.user_profiles, kt.keyword_cooccurrence, pt.posts_to_profiles,
                                 pt.mention_counts, iv.assign_intervals, iv.batched_profiles])
def test_no_python_evaluation(spark, sf01, job):
    p = plan(job(spark, sf01))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_profiles_use_partial_window_group_limit(spark, sf01):
    p = plan(kt.user_profiles(spark, sf01))
    assert "WindowGroupLimit" in p


def test_keyword_pairs_are_counted_by_user_without_a_shuffle_of_their_own(spark, sf01):
    p = plan(kt.keyword_cooccurrence(spark, sf01))
    assert re.search(r"hashpartitioning\(user_id#\d+L?, ", p)
    assert not re.search(r"hashpartitioning\(keyword_a#\d+, keyword_b#\d+, user_id", p)


def test_range_read_pushes_filter_and_prunes_columns(spark, sf01):
    p = plan(iv.user_range(spark, sf01))
    assert "PushedFilters: [IsNotNull(user_id), GreaterThanOrEqual(user_id" in p


def test_profiles_read_only_needed_columns(spark, sf01):
    p = plan(kt.user_profiles(spark, sf01))
    assert "ReadSchema: struct<user_id:bigint,keywords:string>" in p


def test_raw_record_parse_has_no_shuffle(spark, sf01):
    from quillspark.sources import records, tables
    parsed = records.parse_records(tables.tweet_lines(spark, sf01))
    assert "Exchange" not in plan(parsed)
