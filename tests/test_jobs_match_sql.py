"""Every job that has a SQL statement of its result returns exactly that
result, as a multiset of rows, on the sf0.01 tables and on the small tables
with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from quillspark.plans import full_profiles as fp
from quillspark.plans import interest_rules as ir
from quillspark.plans import intervals as iv
from quillspark.plans import keyword_table as kt
from quillspark.plans import phrases as ph
from quillspark.plans import post_reports as pr
from quillspark.plans import post_text as pt
from quillspark.plans import profile_history as hi
from quillspark.plans import profile_variants as pv
from quillspark.plans import raw_records as rr
from quillspark.plans import retention as rn
from quillspark.plans import retweets as rt
from quillspark.plans import sessions as ss
from quillspark.plans import similar_users as su
from quillspark.plans import spellings as sp
from rows import diff, duck_rows, spark_rows
from conftest import duck_for

JOBS = [
    (kt.keyword_occurrences, kt.KEYWORD_OCCURRENCES_SQL),
    (kt.keyword_counts, kt.KEYWORD_COUNTS_SQL),
    (kt.user_profiles, kt.USER_PROFILES_SQL),
    (kt.user_keyword_shares, kt.USER_KEYWORD_SHARES_SQL),
    (kt.distinctive_keywords, kt.DISTINCTIVE_KEYWORDS_SQL),
    (pt.trending_hashtags, pt.TRENDING_HASHTAGS_SQL),
    (iv.profiles_from_interval_file, iv.PROFILES_FROM_INTERVAL_FILE_SQL),
    (kt.profiles_by_shard, kt.PROFILES_BY_SHARD_SQL),
    (kt.global_keyword_counts, kt.GLOBAL_KEYWORD_COUNTS_SQL),
    (kt.distinct_users, kt.DISTINCT_USERS_SQL),
    (kt.users_without_keywords, kt.USERS_WITHOUT_KEYWORDS_SQL),
    (kt.keyword_cooccurrence, kt.KEYWORD_COOCCURRENCE_SQL),
    (su.similar_users, su.SIMILAR_USERS_SQL),
    (pt.post_words, pt.POST_WORDS_SQL),
    (pt.content_words, pt.CONTENT_WORDS_SQL),
    (pt.post_links, pt.POST_LINKS_SQL),
    (pt.post_fragments, pt.POST_FRAGMENTS_SQL),
    (pt.post_hashtags, pt.POST_HASHTAGS_SQL),
    (pt.post_mentions, pt.POST_MENTIONS_SQL),
    (pt.split_compounds, pt.SPLIT_COMPOUNDS_SQL),
    (pt.posts_to_profiles, pt.POSTS_TO_PROFILES_SQL),
    (pt.monthly_post_profiles, pt.MONTHLY_POST_PROFILES_SQL),
    (pt.user_hashtag_profiles, pt.USER_HASHTAG_PROFILES_SQL),
    (pt.top_hashtags_per_shard, pt.TOP_HASHTAGS_PER_SHARD_SQL),
    (pt.hashtag_usage_levels, pt.HASHTAG_USAGE_LEVELS_SQL),
    (ss.user_sessions, ss.USER_SESSIONS_SQL),
    (rn.weekly_user_retention, rn.WEEKLY_USER_RETENTION_SQL),
    (hi.profile_history, hi.PROFILE_HISTORY_SQL),
    (ph.phrase_profiles, ph.PHRASE_PROFILES_SQL),
    (rt.retweet_origins, rt.RETWEET_ORIGINS_SQL),
    (sp.keyword_spellings, sp.KEYWORD_SPELLINGS_SQL),
    (ir.interest_rules, ir.INTEREST_RULES_SQL),
    (fp.full_dataset_profiles, fp.FULL_DATASET_PROFILES_SQL),
    (pt.hashtag_daily_counts, pt.HASHTAG_DAILY_COUNTS_SQL),
    (pt.mention_counts, pt.MENTION_COUNTS_SQL),
    (pt.mention_edges, pt.MENTION_EDGES_SQL),
    (pt.link_host_counts, pt.LINK_HOST_COUNTS_SQL),
    (pr.extract_keywords, pt.EXTRACT_KEYWORDS_SQL),
    (pr.deduplicate_posts, pr.DEDUPLICATE_POSTS_SQL),
    (pr.retweet_share_per_user, pr.RETWEET_SHARE_PER_USER_SQL),
    (pr.heaviest_users, pr.HEAVIEST_USERS_SQL),
    (pr.late_posts, pr.LATE_POSTS_SQL),
    (pr.shard_quality_report, pr.SHARD_QUALITY_REPORT_SQL),
    (iv.user_intervals, iv.USER_INTERVALS_SQL),
    (iv.user_page, iv.USER_PAGE_SQL),
    (iv.page_bounds, iv.PAGE_BOUNDS_SQL),
    (iv.user_range, iv.USER_RANGE_SQL),
    (iv.stored_interval_scan, iv.STORED_INTERVAL_SCAN_SQL),
    (iv.clean_stored_intervals, iv.CLEAN_STORED_INTERVALS_SQL),
    (iv.assign_intervals, iv.ASSIGN_INTERVALS_SQL),
    (iv.uncovered_users, iv.UNCOVERED_USERS_SQL),
    (iv.interval_row_balance, iv.INTERVAL_ROW_BALANCE_SQL),
    (iv.profiles_for_intervals, iv.PROFILES_FOR_INTERVALS_SQL),
    (iv.batched_profiles, iv.BATCHED_PROFILES_SQL),
    (iv.bounded_top_keywords, iv.BOUNDED_TOP_KEYWORDS_SQL),
    (iv.bounded_batched_profiles, iv.BOUNDED_BATCHED_PROFILES_SQL),
    (iv.run_progress_report, iv.RUN_PROGRESS_REPORT_SQL),
    (iv.resume_profiles, iv.RESUME_PROFILES_SQL),
    (pv.legacy_profiles, pv.LEGACY_PROFILES_SQL),
    (pv.incremental_profile_merge, pv.INCREMENTAL_PROFILE_MERGE_SQL),
    (pv.profile_drift, pv.PROFILE_DRIFT_SQL),
    (rr.ingest_post_records, rr.INGEST_POST_RECORDS_SQL),
    (rr.raw_shard_keywords, rr.RAW_SHARD_KEYWORDS_SQL),
]

_DUCKS: dict[str, object] = {}


def _duck(folder):
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_for(folder)
    return _DUCKS[folder]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, job, sql, which):
    folder = f"{data_dir}/{which}"
    got = spark_rows(job(spark, folder))
    want = duck_rows(_duck(folder), sql)
    assert got == want, diff(got, want)
