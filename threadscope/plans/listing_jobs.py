"""Jobs over landed listings, authors and comment threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import authors as aops
from ..operators import enrich as eops
from ..operators import listings as lops
from ..operators import sketches, threads
from ..operators.quality import validate_landing as _validate
from .tables import load

_DEDUP = "SELECT DISTINCT ON (poll_id, community, hot_rank) * FROM listings"
_DAY = "DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER)"

HOT_TOP_N_SQL = f"""
SELECT poll_id, polled_at, community, hot_rank, id, title, author, created_utc, ups, downs,
       num_comments, score
FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, community ORDER BY hot_rank, id) AS rn
      FROM ({_DEDUP}) d) t
WHERE rn <= 10
"""

THREAD_DEPTH_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT ON (comment_id) * FROM comments),
top AS (SELECT comment_id, submission_id FROM c WHERE parent_id IS NULL)
SELECT c.submission_id,
       CAST(count(*) FILTER (WHERE c.parent_id IS NULL) AS INTEGER) AS first_level,
       CAST(count(t.comment_id) AS INTEGER) AS second_level
FROM c LEFT JOIN top t ON t.comment_id = c.parent_id AND t.submission_id = c.submission_id
GROUP BY c.submission_id
"""

AUTHOR_KARMA_SQL = f"""
SELECT l.poll_id, l.community, l.hot_rank, l.id, l.author,
       CAST(coalesce(a.comment_karma, 0) AS INTEGER) AS comment_karma
FROM ({_DEDUP}) l LEFT JOIN authors a ON a.name = l.author
"""

ENRICH_SUBMISSIONS_SQL = f"""
WITH t AS ({THREAD_DEPTH_COUNTS_SQL})
SELECT l.poll_id AS batch_id, l.community, l.hot_rank, l.id, l.title, l.author,
       CAST(trunc(l.created_utc) AS BIGINT) AS post_time, l.ups AS upvotes, l.downs AS downvotes,
       l.num_comments, l.score, CAST(coalesce(a.comment_karma, 0) AS INTEGER) AS comment_karma,
       CAST(coalesce(t.first_level, 0) AS INTEGER) AS first_level_comments_count,
       CAST(coalesce(t.second_level, 0) AS INTEGER) AS second_level_comments_count,
       l.polled_at AS "timestamp"
FROM ({_DEDUP}) l
LEFT JOIN authors a ON a.name = l.author
LEFT JOIN t ON t.submission_id = l.id
"""

POST_TRAJECTORY_SQL = f"""
SELECT id, count(DISTINCT poll_id) AS n_polls, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
       min(hot_rank) AS best_rank, max(ups) AS peak_ups,
       arg_min(ups, (polled_at, poll_id, hot_rank, community)) AS first_ups,
       arg_max(ups, (polled_at, poll_id, hot_rank, community)) AS last_ups,
       CAST(arg_max(ups, (polled_at, poll_id, hot_rank, community)) AS BIGINT)
         - arg_min(ups, (polled_at, poll_id, hot_rank, community)) AS ups_gain
FROM ({_DEDUP}) d GROUP BY id
"""

HOT_DWELL_TIME_SQL = f"""
SELECT community, id, count(DISTINCT poll_id) AS polls_in_top, min(polled_at) AS first_in_top,
       max(polled_at) AS last_in_top, min(hot_rank) AS best_rank
FROM ({HOT_TOP_N_SQL}) t GROUP BY community, id
"""

OBSERVATION_DELTAS_SQL = f"""
SELECT poll_id, community, hot_rank, id,
       lag(poll_id) OVER w AS prev_poll_id,
       CAST(hot_rank - lag(hot_rank) OVER w AS INTEGER) AS rank_change,
       CAST(ups AS BIGINT) - lag(ups) OVER w AS ups_change,
       CAST(num_comments AS BIGINT) - lag(num_comments) OVER w AS comments_change,
       CAST(trunc((epoch_us(polled_at) - epoch_us(lag(polled_at) OVER w)) / 1000000) AS BIGINT) AS seconds_since
FROM ({_DEDUP}) d
WINDOW w AS (PARTITION BY community, id ORDER BY polled_at, poll_id, hot_rank)
"""

DAILY_TOP_POSTS_SQL = f"""
SELECT community, day, CAST(rk AS INTEGER) AS rank, id, best_score FROM (
  SELECT *, row_number() OVER (PARTITION BY community, day ORDER BY best_score DESC, id) AS rk
  FROM (SELECT community, {_DAY.format(c='polled_at')} AS day, id, max(score) AS best_score
        FROM ({_DEDUP}) d GROUP BY 1, 2, 3) b) r
WHERE rk <= 10
"""

COMMUNITY_DAILY_ACTIVITY_SQL = f"""
WITH d AS (SELECT *, {_DAY.format(c='polled_at')} AS day FROM ({_DEDUP}) x),
f AS (SELECT community, {_DAY.format(c='min(polled_at)')} AS day, id FROM d GROUP BY community, id)
SELECT d.community, d.day, count(DISTINCT poll_id) AS polls, count(*) AS observations,
       count(DISTINCT d.id) AS posts, count(DISTINCT author) AS authors,
       coalesce((SELECT count(*) FROM f WHERE f.community = d.community AND f.day = d.day), 0) AS new_posts,
       max(ups) AS max_ups
FROM d GROUP BY d.community, d.day
"""

POSTING_HOUR_PROFILE_SQL = """
SELECT community, CAST(floor(c / 3600) % 24 AS INTEGER) AS hour, count(*) AS posts
FROM (SELECT community, id, min(created_utc) AS c FROM listings GROUP BY 1, 2) p
WHERE c IS NOT NULL GROUP BY 1, 2
"""

RANK_SCORE_CORRELATION_SQL = f"""
SELECT community, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(CAST(hot_rank AS DOUBLE)) > 0 AND var_pop(CAST(score AS DOUBLE)) > 0
            THEN corr(CAST(hot_rank AS DOUBLE), CAST(score AS DOUBLE)) END AS pearson_r
FROM ({_DEDUP}) d GROUP BY community
"""

RANK_INVERSIONS_SQL = f"""
WITH d AS ({_DEDUP}),
n AS (SELECT poll_id, community, CAST(count(*) AS INTEGER) AS n_rows FROM d GROUP BY 1, 2),
p AS (SELECT a.poll_id, a.community,
             count(*) FILTER (WHERE a.hot_rank <> b.hot_rank) AS pairs,
             count(*) FILTER (WHERE a.hot_rank < b.hot_rank AND a.score < b.score) AS inversions
      FROM d a JOIN d b ON a.poll_id = b.poll_id AND a.community = b.community AND a.hot_rank < b.hot_rank
      GROUP BY 1, 2)
SELECT n.poll_id, n.community, n.n_rows, coalesce(p.pairs, 0) AS pairs, coalesce(p.inversions, 0) AS inversions
FROM n LEFT JOIN p USING (poll_id, community)
"""

CROSS_COMMUNITY_AUTHORS_SQL = f"""
SELECT author, count(DISTINCT community) AS communities, count(DISTINCT id) AS posts, count(*) AS observations
FROM ({_DEDUP}) d WHERE author IS NOT NULL GROUP BY author HAVING count(DISTINCT community) >= 2
"""

COMMUNITY_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT community, author FROM listings WHERE author IS NOT NULL),
s AS (SELECT community, count(*) AS n FROM m GROUP BY 1),
p AS (SELECT a.community AS community_a, b.community AS community_b, count(*) AS shared
      FROM m a JOIN m b ON a.author = b.author AND a.community < b.community GROUP BY 1, 2)
SELECT community_a, community_b, shared,
       shared / (sa.n + sb.n - shared) AS jaccard
FROM p JOIN s sa ON sa.community = p.community_a JOIN s sb ON sb.community = p.community_b
"""

AUTHOR_LEADERBOARD_SQL = f"""
WITH t AS ({HOT_TOP_N_SQL}),
c AS (SELECT community, author, count(DISTINCT id) AS top_posts FROM t WHERE author IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY community ORDER BY top_posts DESC, author) AS rk FROM c)
SELECT community, CAST(rk AS INTEGER) AS rank, author, top_posts, a.comment_karma
FROM r LEFT JOIN authors a ON a.name = r.author WHERE rk <= 10
"""

COMMUNITY_THREAD_STATS_SQL = f"""
WITH t AS ({THREAD_DEPTH_COUNTS_SQL}),
p AS (SELECT DISTINCT community, id FROM listings),
j AS (SELECT p.community, coalesce(t.first_level, 0) AS l1, coalesce(t.second_level, 0) AS l2
      FROM p LEFT JOIN t ON t.submission_id = p.id)
SELECT community, count(*) AS posts, count(*) FILTER (WHERE l1 > 0) AS posts_with_comments,
       CAST(sum(l1) AS BIGINT) AS first_level_total, CAST(sum(l2) AS BIGINT) AS second_level_total,
       CASE WHEN sum(l1) <> 0 THEN sum(l2) / sum(l1) END AS reply_ratio
FROM j GROUP BY community
"""

ORPHAN_COMMENTS_SQL = """
WITH c AS (SELECT DISTINCT ON (comment_id) * FROM comments)
SELECT r.comment_id, r.submission_id, r.parent_id,
       CASE WHEN p.comment_id IS NULL THEN 'missing_parent' ELSE 'cross_post_parent' END AS reason
FROM c r LEFT JOIN c p ON p.comment_id = r.parent_id
WHERE r.parent_id IS NOT NULL AND (p.comment_id IS NULL OR p.submission_id <> r.submission_id)
"""


def hot_top_n(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return eops.hot_top_n(load(spark, root, "listings")[0], n)


def enrich_submissions(spark: SparkSession, root: str) -> DataFrame:
    return eops.enrich_submissions(*load(spark, root, "listings", "authors", "comments"))


def author_karma(spark: SparkSession, root: str) -> DataFrame:
    listings, authors = load(spark, root, "listings", "authors")
    rows = eops.author_karma(eops.distinct_listings(listings, "id", "author"), authors)
    return rows.select("poll_id", "community", "hot_rank", "id", "author", "comment_karma")


def thread_depth_counts(spark: SparkSession, root: str) -> DataFrame:
    return eops.thread_depth_counts(load(spark, root, "comments")[0])


def community_rules(spark: SparkSession, root: str) -> DataFrame:
    return eops.community_rules(load(spark, root, "rules")[0])


def community_profile(spark: SparkSession, root: str) -> DataFrame:
    return eops.community_profile(*load(spark, root, "communities", "rules"))


def post_trajectory(spark: SparkSession, root: str) -> DataFrame:
    return lops.post_trajectory(load(spark, root, "listings")[0])


def hot_dwell_time(spark: SparkSession, root: str) -> DataFrame:
    return lops.hot_dwell_time(load(spark, root, "listings")[0])


def listing_churn(spark: SparkSession, root: str) -> DataFrame:
    return lops.listing_churn(load(spark, root, "listings")[0])


def observation_deltas(spark: SparkSession, root: str) -> DataFrame:
    return lops.observation_deltas(load(spark, root, "listings")[0])


def rank_score_correlation(spark: SparkSession, root: str) -> DataFrame:
    return lops.rank_score_correlation(load(spark, root, "listings")[0])


def rank_inversions(spark: SparkSession, root: str) -> DataFrame:
    return lops.rank_inversions(load(spark, root, "listings")[0])


def daily_top_posts(spark: SparkSession, root: str) -> DataFrame:
    return lops.daily_top_posts(load(spark, root, "listings")[0])


def community_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return lops.community_daily_activity(load(spark, root, "listings")[0])


def first_seen_latency(spark: SparkSession, root: str) -> DataFrame:
    return lops.first_seen_latency(load(spark, root, "listings")[0])


def posting_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return lops.posting_hour_profile(load(spark, root, "listings")[0])


def rolling_poll_activity(spark: SparkSession, root: str) -> DataFrame:
    return lops.rolling_poll_activity(load(spark, root, "listings")[0])


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_authors(load(spark, root, "listings")[0])


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_score_quantiles(load(spark, root, "listings")[0])


def approx_heavy_authors(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_heavy_authors(load(spark, root, "listings")[0])


def author_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return aops.author_leaderboard(*load(spark, root, "listings", "authors"))


def author_streaks(spark: SparkSession, root: str) -> DataFrame:
    return aops.author_streaks(load(spark, root, "listings")[0])


def community_overlap(spark: SparkSession, root: str) -> DataFrame:
    return aops.community_overlap(load(spark, root, "listings")[0])


def cross_community_authors(spark: SparkSession, root: str) -> DataFrame:
    return aops.cross_community_authors(load(spark, root, "listings")[0])


def author_karma_by_community(spark: SparkSession, root: str) -> DataFrame:
    return aops.author_karma_by_community(*load(spark, root, "listings", "authors"))


def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    return aops.duplicate_titles(load(spark, root, "listings")[0])


def trending_title_terms(spark: SparkSession, root: str) -> DataFrame:
    return aops.trending_title_terms(load(spark, root, "listings")[0])


def community_thread_stats(spark: SparkSession, root: str) -> DataFrame:
    return aops.community_thread_stats(*load(spark, root, "listings", "comments"))


def daily_leaders(spark: SparkSession, root: str) -> DataFrame:
    return aops.daily_leaders(*load(spark, root, "listings", "authors", "comments"))


def comment_depths(spark: SparkSession, root: str) -> DataFrame:
    return threads.comment_depths(load(spark, root, "comments")[0])


def thread_shape(spark: SparkSession, root: str) -> DataFrame:
    return threads.thread_shape(load(spark, root, "comments")[0])


def subtree_sizes(spark: SparkSession, root: str) -> DataFrame:
    return threads.subtree_sizes(load(spark, root, "comments")[0])


def comment_cycles(spark: SparkSession, root: str) -> DataFrame:
    return threads.comment_cycles(load(spark, root, "comments")[0])


def orphan_comments(spark: SparkSession, root: str) -> DataFrame:
    return threads.orphan_comments(load(spark, root, "comments")[0])


def validate_landing(spark: SparkSession, root: str) -> DataFrame:
    return _validate(*load(spark, root, "listings", "authors", "comments", "communities", "rules"))


ROLLING_POLL_ACTIVITY_SQL = f"""
WITH d AS ({_DEDUP}),
p AS (SELECT DISTINCT community, poll_id, polled_at FROM d)
SELECT p.community, p.poll_id, p.polled_at, count(*) AS observations_24h, count(DISTINCT d.id) AS posts_24h
FROM p JOIN d ON d.community = p.community
 AND epoch_us(d.polled_at) > epoch_us(p.polled_at) - 86400000000 AND d.polled_at <= p.polled_at
GROUP BY 1, 2, 3
"""

LISTING_CHURN_SQL = f"""
WITH t AS ({HOT_TOP_N_SQL}),
polls AS (SELECT community, poll_id, min(polled_at) AS polled_at FROM t GROUP BY 1, 2),
seq AS (SELECT *, lag(poll_id) OVER (PARTITION BY community ORDER BY polled_at, poll_id) AS prev_poll_id FROM polls),
m AS (SELECT DISTINCT community, poll_id, id FROM t)
SELECT s.community, s.poll_id, s.prev_poll_id,
  CAST((SELECT count(*) FROM m c WHERE c.community = s.community AND c.poll_id = s.poll_id
        AND NOT EXISTS (SELECT 1 FROM m q WHERE q.community = s.community AND q.poll_id = s.prev_poll_id AND q.id = c.id)) AS INTEGER) AS entered,
  CAST((SELECT count(*) FROM m q WHERE q.community = s.community AND q.poll_id = s.prev_poll_id
        AND NOT EXISTS (SELECT 1 FROM m c WHERE c.community = s.community AND c.poll_id = s.poll_id AND c.id = q.id)) AS INTEGER) AS exited
FROM seq s WHERE s.prev_poll_id IS NOT NULL
"""

AUTHOR_STREAKS_SQL = f"""
WITH t AS ({HOT_TOP_N_SQL}),
d AS (SELECT DISTINCT author, {_DAY.format(c='polled_at')} AS day FROM t WHERE author IS NOT NULL),
g AS (SELECT author, day, day - CAST(row_number() OVER (PARTITION BY author ORDER BY day) AS INTEGER) AS grp FROM d),
r AS (SELECT author, grp, count(*) AS len, min(day) AS start FROM g GROUP BY 1, 2)
SELECT author, CAST(sum(len) AS INTEGER) AS active_days,
       CAST(max(len) AS INTEGER) AS longest_streak,
       arg_min(start, (-len, start)) AS streak_start
FROM r GROUP BY author
"""

FIRST_SEEN_LATENCY_SQL = f"""
WITH p AS (SELECT community, id, epoch_us(min(polled_at)) / 1e6 - min(created_utc) AS latency
           FROM ({_DEDUP}) d GROUP BY 1, 2 HAVING min(created_utc) IS NOT NULL),
c AS (SELECT community, latency, count(*) OVER (PARTITION BY community) AS n,
             count(*) OVER (PARTITION BY community ORDER BY latency RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM p)
SELECT community, max(n) AS posts, min(latency) FILTER (WHERE cum * 2 >= n) AS median_latency_s,
       max(latency) AS max_latency_s
FROM c GROUP BY community
"""

AUTHOR_KARMA_BY_COMMUNITY_SQL = """
WITH m AS (SELECT DISTINCT community, author FROM listings WHERE author IS NOT NULL),
k AS (SELECT m.community, a.name, a.comment_karma AS karma FROM m LEFT JOIN authors a ON a.name = m.author),
c AS (SELECT community, karma, count(*) OVER (PARTITION BY community) AS n,
             count(*) OVER (PARTITION BY community ORDER BY karma RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM k WHERE name IS NOT NULL),
q AS (SELECT community, min(karma) FILTER (WHERE cum * 2 >= n) AS median_karma,
             min(karma) FILTER (WHERE cum * 10 >= n * 9) AS p90_karma FROM c GROUP BY 1)
SELECT k.community, count(k.name) AS authors_known, count(*) FILTER (WHERE k.name IS NULL) AS unknown_authors,
       CAST(any_value(q.median_karma) AS INTEGER) AS median_karma, CAST(any_value(q.p90_karma) AS INTEGER) AS p90_karma,
       CAST(max(k.karma) AS INTEGER) AS max_karma
FROM k LEFT JOIN q ON q.community = k.community GROUP BY k.community
"""

COMMUNITY_RULES_SQL = """
SELECT community, list(short_name ORDER BY rule_rank) AS rules, CAST(count(*) AS INTEGER) AS n_rules
FROM (SELECT DISTINCT ON (community, rule_rank) * FROM rules) r GROUP BY community
"""

COMMUNITY_PROFILE_SQL = f"""
SELECT c.display_name AS name, c.subscribers, c.active_user_count AS active_users, c.description,
       c.created_utc, c.url, c.over18 AS nsfw, coalesce(r.rules, []) AS rules
FROM communities c LEFT JOIN ({COMMUNITY_RULES_SQL}) r ON r.community = c.display_name
"""

VALIDATE_LANDING_SQL = """
SELECT 'listings' AS table_name, 'duplicate_row' AS check_name,
       (SELECT count(*) FROM listings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM listings)) AS violations
UNION ALL SELECT 'listings', 'unknown_community',
       (SELECT count(*) FROM listings WHERE community IS NULL OR community NOT IN (SELECT display_name FROM communities WHERE display_name IS NOT NULL))
UNION ALL SELECT 'listings', 'null_author', (SELECT count(*) FROM listings WHERE author IS NULL)
UNION ALL SELECT 'listings', 'unknown_author',
       (SELECT count(*) FROM listings WHERE author IS NOT NULL AND author NOT IN (SELECT name FROM authors WHERE name IS NOT NULL))
UNION ALL SELECT 'listings', 'long_title', (SELECT count(*) FROM listings WHERE length(title) > 255)
UNION ALL SELECT 'comments', 'duplicate_row',
       (SELECT count(*) FROM comments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM comments))
UNION ALL SELECT 'comments', 'missing_parent',
       (SELECT count(*) FROM comments WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT comment_id FROM comments))
UNION ALL SELECT 'comments', 'cross_post_parent',
       (SELECT count(*) FROM comments r JOIN (SELECT DISTINCT ON (comment_id) comment_id, submission_id FROM comments) p
          ON p.comment_id = r.parent_id WHERE p.submission_id <> r.submission_id)
UNION ALL SELECT 'rules', 'unknown_community',
       (SELECT count(*) FROM rules WHERE community IS NULL OR community NOT IN (SELECT display_name FROM communities WHERE display_name IS NOT NULL))
UNION ALL SELECT 'communities', 'no_rules',
       (SELECT count(*) FROM communities WHERE display_name IS NULL OR display_name NOT IN (SELECT community FROM rules WHERE community IS NOT NULL))
"""

DAILY_LEADERS_SQL = f"""
WITH e AS ({ENRICH_SUBMISSIONS_SQL}),
d AS (SELECT *, {_DAY.format(c='"timestamp"')} AS day FROM e)
SELECT DISTINCT community, day,
  first_value(author) OVER (PARTITION BY community, day ORDER BY upvotes DESC NULLS LAST, author ASC NULLS LAST) AS most_upvoted_author,
  first_value(title) OVER (PARTITION BY community, day ORDER BY downvotes DESC NULLS LAST, title ASC NULLS LAST) AS higher_downvotes_title,
  first_value(title) OVER (PARTITION BY community, day ORDER BY num_comments DESC NULLS LAST, title ASC NULLS LAST) AS most_num_comments_title,
  first_value(title) OVER (PARTITION BY community, day ORDER BY score DESC NULLS LAST, title ASC NULLS LAST) AS highest_score_title,
  first_value(author) OVER (PARTITION BY community, day ORDER BY comment_karma DESC NULLS LAST, author ASC NULLS LAST) AS highest_comment_karma_author
FROM d
"""


FIRST_LEVEL_COMMENTS_SQL = """
SELECT submission_id, CAST(count(*) AS INTEGER) AS first_level
FROM (SELECT DISTINCT ON (comment_id) * FROM comments) c WHERE parent_id IS NULL GROUP BY 1
"""


def first_level_comments(spark: SparkSession, root: str) -> DataFrame:
    """Top-level comments per post (posts with at least one)."""
    counts = eops.thread_depth_counts(load(spark, root, "comments")[0])
    return counts.where("first_level > 0").select("submission_id", "first_level")


def second_level_comments(spark: SparkSession, root: str) -> DataFrame:
    """Direct replies to top-level comments per post (posts with at least one)."""
    counts = eops.thread_depth_counts(load(spark, root, "comments")[0])
    return counts.where("second_level > 0").select("submission_id", "second_level")


def filter_communities(spark: SparkSession, root: str, names=eops.WATCHED) -> DataFrame:
    """Listing rows of the watched communities."""
    return eops.filter_communities(load(spark, root, "listings")[0], names)


def project_submission(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows renamed to the submission record's eight post attributes."""
    rows = eops.project_submission(load(spark, root, "listings")[0])
    return rows.select("id", "title", "author", "post_time", "upvotes", "downvotes", "num_comments", "score")


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched listing observation encoded as a JSON submission message."""
    from ..functions.messages import encode_record
    from .. import schemas
    rows = eops.enrich_submissions(*load(spark, root, "listings", "authors", "comments"))
    return rows.select("batch_id", "community", "hot_rank", encode_record(*schemas.SUBMISSION_FIELDS).alias("value"))


# Runs of Unicode white space, spelled out for engines whose \s is ASCII-only.
_WS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

DUPLICATE_TITLES_SQL = f"""
WITH t AS (
  SELECT lower(regexp_replace(regexp_replace(title, '{_WS}', ' ', 'g'), '^ | $', '', 'g')) AS title_norm,
         id, community
  FROM listings)
SELECT title_norm, count(DISTINCT id) AS posts, count(DISTINCT community) AS communities, min(id) AS first_id
FROM t GROUP BY title_norm HAVING count(DISTINCT id) >= 2
"""

TRENDING_TITLE_TERMS_SQL = f"""
WITH d AS ({_DEDUP}),
f AS (SELECT id, arg_min(struct_pack(polled_at, title), (polled_at, poll_id, hot_rank, community)) AS r
      FROM d GROUP BY id),
w AS (SELECT DISTINCT {_DAY.format(c='r.polled_at')} AS day, id,
             unnest(regexp_extract_all(lower(r.title), '[\\p{{L}}\\p{{Nd}}]+')) AS word
      FROM f),
c AS (SELECT day, word, count(*) AS posts FROM w WHERE length(word) >= 3 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, word) AS rk FROM c)
SELECT day, CAST(rk AS INTEGER) AS rank, word, posts FROM r WHERE rk <= 20
"""


def forecast_peak_upvotes(spark: SparkSession, root: str, cutoff: str = "2026-03-20T00:00:00Z") -> DataFrame:
    """The most upvotes that posts first seen since ``cutoff`` will reach,
    forecast from how earlier posts grew."""
    return lops.forecast_peak_upvotes(load(spark, root, "listings")[0], F.lit(cutoff).cast("timestamp"))
