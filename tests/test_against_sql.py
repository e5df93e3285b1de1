"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from threadscope.plans import listing_jobs, log_jobs, state_jobs

from .conftest import assert_same_rows, data_dir

CASES = {
    "decode_messages": (log_jobs.decode_messages, log_jobs.DECODE_MESSAGES_SQL),
    "batch_summary": (log_jobs.batch_summary, log_jobs.BATCH_SUMMARY_SQL),
    "community_batch_summary": (log_jobs.community_batch_summary, log_jobs.COMMUNITY_BATCH_SUMMARY_SQL),
    "author_max_upvotes": (log_jobs.author_max_upvotes, log_jobs.AUTHOR_MAX_UPVOTES_SQL),
    "batch_row_count": (log_jobs.batch_row_count, log_jobs.BATCH_ROW_COUNT_SQL),
    "read_from_offsets": (log_jobs.read_from_offsets, log_jobs.READ_FROM_OFFSETS_SQL),
    "late_messages": (log_jobs.late_messages, log_jobs.LATE_MESSAGES_SQL),
    "message_size_stats": (log_jobs.message_size_stats, log_jobs.MESSAGE_SIZE_STATS_SQL),
    "hot_top_n": (listing_jobs.hot_top_n, listing_jobs.HOT_TOP_N_SQL),
    "enrich_submissions": (listing_jobs.enrich_submissions, listing_jobs.ENRICH_SUBMISSIONS_SQL),
    "author_karma": (listing_jobs.author_karma, listing_jobs.AUTHOR_KARMA_SQL),
    "thread_depth_counts": (listing_jobs.thread_depth_counts, listing_jobs.THREAD_DEPTH_COUNTS_SQL),
    "post_trajectory": (listing_jobs.post_trajectory, listing_jobs.POST_TRAJECTORY_SQL),
    "hot_dwell_time": (listing_jobs.hot_dwell_time, listing_jobs.HOT_DWELL_TIME_SQL),
    "observation_deltas": (listing_jobs.observation_deltas, listing_jobs.OBSERVATION_DELTAS_SQL),
    "rank_score_correlation": (listing_jobs.rank_score_correlation, listing_jobs.RANK_SCORE_CORRELATION_SQL),
    "rank_inversions": (listing_jobs.rank_inversions, listing_jobs.RANK_INVERSIONS_SQL),
    "daily_top_posts": (listing_jobs.daily_top_posts, listing_jobs.DAILY_TOP_POSTS_SQL),
    "community_daily_activity": (listing_jobs.community_daily_activity,
                                 listing_jobs.COMMUNITY_DAILY_ACTIVITY_SQL),
    "posting_hour_profile": (listing_jobs.posting_hour_profile, listing_jobs.POSTING_HOUR_PROFILE_SQL),
    "cross_community_authors": (listing_jobs.cross_community_authors,
                                listing_jobs.CROSS_COMMUNITY_AUTHORS_SQL),
    "community_overlap": (listing_jobs.community_overlap, listing_jobs.COMMUNITY_OVERLAP_SQL),
    "author_leaderboard": (listing_jobs.author_leaderboard, listing_jobs.AUTHOR_LEADERBOARD_SQL),
    "community_thread_stats": (listing_jobs.community_thread_stats, listing_jobs.COMMUNITY_THREAD_STATS_SQL),
    "orphan_comments": (listing_jobs.orphan_comments, listing_jobs.ORPHAN_COMMENTS_SQL),
    "rolling_poll_activity": (listing_jobs.rolling_poll_activity, listing_jobs.ROLLING_POLL_ACTIVITY_SQL),
    "listing_churn": (listing_jobs.listing_churn, listing_jobs.LISTING_CHURN_SQL),
    "author_streaks": (listing_jobs.author_streaks, listing_jobs.AUTHOR_STREAKS_SQL),
    "first_seen_latency": (listing_jobs.first_seen_latency, listing_jobs.FIRST_SEEN_LATENCY_SQL),
    "author_karma_by_community": (listing_jobs.author_karma_by_community,
                                  listing_jobs.AUTHOR_KARMA_BY_COMMUNITY_SQL),
    "community_rules": (listing_jobs.community_rules, listing_jobs.COMMUNITY_RULES_SQL),
    "community_profile": (listing_jobs.community_profile, listing_jobs.COMMUNITY_PROFILE_SQL),
    "validate_landing": (listing_jobs.validate_landing, listing_jobs.VALIDATE_LANDING_SQL),
    "daily_leaders": (listing_jobs.daily_leaders, listing_jobs.DAILY_LEADERS_SQL),
    "producer_sessions": (log_jobs.producer_sessions, log_jobs.PRODUCER_SESSIONS_SQL),
    "audit_stored_results": (log_jobs.audit_stored_results, log_jobs.AUDIT_STORED_RESULTS_SQL),
    "first_level_comments": (listing_jobs.first_level_comments, listing_jobs.FIRST_LEVEL_COMMENTS_SQL),
    "decode_profiles": (log_jobs.decode_profiles, log_jobs.DECODE_PROFILES_SQL),
    "leader_counts": (log_jobs.leader_counts, log_jobs.LEADER_COUNTS_SQL),
    "duplicate_titles": (listing_jobs.duplicate_titles, listing_jobs.DUPLICATE_TITLES_SQL),
    "trending_title_terms": (listing_jobs.trending_title_terms, listing_jobs.TRENDING_TITLE_TERMS_SQL),
    "subscriber_growth": (log_jobs.subscriber_growth, log_jobs.SUBSCRIBER_GROWTH_SQL),
    "dedup_messages": (log_jobs.dedup_messages, log_jobs.DEDUP_MESSAGES_SQL),
    "unknown_fields": (log_jobs.unknown_fields, log_jobs.UNKNOWN_FIELDS_SQL),
    "decode_quality_hourly": (log_jobs.decode_quality_hourly, log_jobs.DECODE_QUALITY_HOURLY_SQL),
    "upsert_post_state": (state_jobs.upsert_post_state, state_jobs.UPSERT_POST_STATE_SQL),
    "check_sink_contract": (state_jobs.check_sink_contract, state_jobs.CHECK_SINK_CONTRACT_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, sf):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(sf)), sql, sf)
