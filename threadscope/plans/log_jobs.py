"""Jobs over the message log: decoding, per-batch leaders, log health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..functions.timeutil import batch_id_of
from ..operators import leaders, messages as ops
from .tables import load

def _int_field(name: str, sql_type: str = "INTEGER") -> str:
    return (f"CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, '$.{name}') AS {sql_type}) END AS {name}")


def _text_field(name: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{name}') <> 'NULL' "
            f"THEN json_extract_string(j, '$.{name}') END AS {name}")


# Decoded submission records (one per distinct record), as DuckDB SQL: the
# shared first step of the log queries' reference SQL.
DECODED_SUBMISSIONS_CTE = f"""
recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM messages WHERE topic = 'forum.submissions'
), decoded AS (
  SELECT "partition", "offset",
         {_text_field('id')}, {_text_field('title')}, {_text_field('author')},
         CASE WHEN json_type(j, '$.post_time') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.post_time') AS BIGINT)
              WHEN json_type(j, '$.post_time') = 'DOUBLE'
              THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(j, '$.post_time') AS DOUBLE)) AS BIGINT)
         END AS post_time,
         {_int_field('upvotes')}, {_int_field('downvotes')}, {_int_field('num_comments')},
         {_int_field('score')}, {_int_field('comment_karma')},
         {_int_field('first_level_comments_count')}, {_int_field('second_level_comments_count')},
         "timestamp"
  FROM recs
)"""

DECODE_MESSAGES_SQL = f"WITH {DECODED_SUBMISSIONS_CTE} SELECT * FROM decoded"

def _leaders_by(keys: str) -> str:
    """The five leaders' labels over the rows that share ``keys``."""
    return f"""
  first_value(author) OVER (PARTITION BY {keys}
    ORDER BY upvotes DESC NULLS LAST, author ASC NULLS LAST) AS most_upvoted_author,
  first_value(title) OVER (PARTITION BY {keys}
    ORDER BY downvotes DESC NULLS LAST, title ASC NULLS LAST) AS higher_downvotes_title,
  first_value(title) OVER (PARTITION BY {keys}
    ORDER BY num_comments DESC NULLS LAST, title ASC NULLS LAST) AS most_num_comments_title,
  first_value(title) OVER (PARTITION BY {keys}
    ORDER BY score DESC NULLS LAST, title ASC NULLS LAST) AS highest_score_title,
  first_value(author) OVER (PARTITION BY {keys}
    ORDER BY comment_karma DESC NULLS LAST, author ASC NULLS LAST) AS highest_comment_karma_author"""


BATCH_SUMMARY_SQL = f"""
WITH {DECODED_SUBMISSIONS_CTE}, b AS (
  SELECT CAST(floor(epoch_us("timestamp") / 30000000) AS BIGINT) AS batch_id, * FROM decoded
)
SELECT DISTINCT batch_id, {_leaders_by("batch_id")}
FROM b
"""

COMMUNITY_BATCH_SUMMARY_SQL = f"""
WITH {DECODED_SUBMISSIONS_CTE}, listed AS (
  SELECT DISTINCT ON (id, polled_at) id, polled_at, community FROM listings
  ORDER BY id, polled_at, poll_id DESC, hot_rank, community
), b AS (
  SELECT CAST(floor(epoch_us(d."timestamp") / 30000000) AS BIGINT) AS batch_id, l.community, d.*
  FROM decoded d ASOF LEFT JOIN listed l ON d.id = l.id AND d."timestamp" >= l.polled_at
)
SELECT DISTINCT batch_id, community, {_leaders_by("batch_id, community")}
FROM b
"""

AUTHOR_MAX_UPVOTES_SQL = f"""
WITH {DECODED_SUBMISSIONS_CTE}
SELECT CAST(floor(epoch_us("timestamp") / 30000000) AS BIGINT) AS batch_id, author,
       max(upvotes) AS max_upvotes
FROM decoded GROUP BY 1, 2
"""

BATCH_ROW_COUNT_SQL = """
SELECT CAST(floor(epoch_us("timestamp") / 30000000) AS BIGINT) AS batch_id,
       count(*) AS row_count
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages
      WHERE topic = 'forum.submissions') r
GROUP BY 1
"""

MESSAGE_SIZE_STATS_SQL = """
SELECT topic,
       DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER) AS day,
       count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS total_bytes,
       CAST(max(octet_length(value)) AS INTEGER) AS max_bytes
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages) r
GROUP BY 1, 2
"""

LATE_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages),
p AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_timestamp
  FROM r)
SELECT topic, "partition", "offset", "timestamp", prior_max_timestamp,
       (epoch_us(prior_max_timestamp) - epoch_us("timestamp")) / 1e6 AS lateness_s
FROM p WHERE (epoch_us(prior_max_timestamp) - epoch_us("timestamp")) / 1e6 > 60
"""

READ_FROM_OFFSETS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", value
FROM messages WHERE topic = 'forum.submissions'
"""


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "messages")[0]


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return ops.decode_messages(_messages(spark, root))


def decode_profiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.decode_profiles(_messages(spark, root))


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per 30-second batch of decoded submissions, the five leader labels.
    Landing copies cannot change a leader, so they are not removed first."""
    subs = leaders.submissions_with_batch(_messages(spark, root), dedupe=False)
    return leaders.batch_summary(subs)


def author_max_upvotes(spark: SparkSession, root: str) -> DataFrame:
    subs = leaders.submissions_with_batch(_messages(spark, root), dedupe=False)
    return leaders.author_max_upvotes(subs)


def batch_row_count(spark: SparkSession, root: str) -> DataFrame:
    recs = ops.distinct_records(ops.topic_records(_messages(spark, root), schemas.SUBMISSION_TOPIC), "timestamp")
    return leaders.batch_row_count(recs.withColumn("batch_id", batch_id_of(F.col("timestamp"))))


def read_from_offsets(spark: SparkSession, root: str, starting="earliest") -> DataFrame:
    return ops.read_from_offsets(_messages(spark, root), schemas.SUBMISSION_TOPIC, starting)


def dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    return ops.dedup_messages(_messages(spark, root))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    return ops.late_messages(_messages(spark, root))


def decode_quality_hourly(spark: SparkSession, root: str) -> DataFrame:
    return ops.decode_quality_hourly(_messages(spark, root))


def unknown_fields(spark: SparkSession, root: str) -> DataFrame:
    return ops.unknown_fields(_messages(spark, root))


def message_size_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.message_size_stats(_messages(spark, root))


def producer_sessions(spark: SparkSession, root: str) -> DataFrame:
    return ops.producer_sessions(_messages(spark, root))


def subscriber_growth(spark: SparkSession, root: str) -> DataFrame:
    return ops.subscriber_growth(_messages(spark, root))


def audit_stored_results(spark: SparkSession, root: str) -> DataFrame:
    """Stored summaries against summaries recomputed from the log."""
    msgs, stored = load(spark, root, "messages", "stored_results")
    fresh = batch_summary(spark, root).withColumn("batch_id", F.col("batch_id").cast("double"))
    s = stored.select("batch_id", *[F.col(c).alias(f"s_{c}") for c in schemas.SUMMARY_LABELS], F.lit(1).alias("_s"))
    r = fresh.select("batch_id", *[F.col(c).alias(f"r_{c}") for c in schemas.SUMMARY_LABELS], F.lit(1).alias("_r"))
    both = s.join(r, "batch_id", "full_outer")
    diffs = F.concat_ws(",", *[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c))
                              for c in schemas.SUMMARY_LABELS])
    status = (F.when(F.col("_r").isNull(), "missing_recomputed")
              .when(F.col("_s").isNull(), "missing_stored")
              .when(diffs != "", "mismatch"))
    return (both.select("batch_id", status.alias("status"),
                        F.when(status == "mismatch", diffs).alias("mismatched"))
            .where(F.col("status").isNotNull()))


PRODUCER_SESSIONS_SQL = f"""
WITH {DECODED_SUBMISSIONS_CTE},
g AS (SELECT "partition", "offset", "timestamp", id,
             CASE WHEN lag("timestamp") OVER w IS NULL
                    OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > 300000000 THEN 1 ELSE 0 END AS s
      FROM decoded WINDOW w AS (PARTITION BY "partition" ORDER BY "timestamp", "offset")),
SELECT "partition", min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS records, count(DISTINCT id) AS posts
FROM (SELECT *, sum(s) OVER (PARTITION BY "partition" ORDER BY "timestamp", "offset" ROWS UNBOUNDED PRECEDING) AS k
      FROM g) x
GROUP BY "partition", k
"""

AUDIT_STORED_RESULTS_SQL = f"""
WITH r AS ({BATCH_SUMMARY_SQL}),
j AS (SELECT coalesce(s.batch_id, CAST(r.batch_id AS DOUBLE)) AS batch_id, s.batch_id AS sb, r.batch_id AS rb,
             concat_ws(',',
               CASE WHEN s.most_upvoted_author IS DISTINCT FROM r.most_upvoted_author THEN 'most_upvoted_author' END,
               CASE WHEN s.higher_downvotes_title IS DISTINCT FROM r.higher_downvotes_title THEN 'higher_downvotes_title' END,
               CASE WHEN s.most_num_comments_title IS DISTINCT FROM r.most_num_comments_title THEN 'most_num_comments_title' END,
               CASE WHEN s.highest_score_title IS DISTINCT FROM r.highest_score_title THEN 'highest_score_title' END,
               CASE WHEN s.highest_comment_karma_author IS DISTINCT FROM r.highest_comment_karma_author THEN 'highest_comment_karma_author' END
             ) AS diffs
      FROM stored_results s FULL OUTER JOIN r ON s.batch_id = CAST(r.batch_id AS DOUBLE))
SELECT batch_id,
       CASE WHEN rb IS NULL THEN 'missing_recomputed' WHEN sb IS NULL THEN 'missing_stored' ELSE 'mismatch' END AS status,
       CASE WHEN rb IS NOT NULL AND sb IS NOT NULL THEN diffs END AS mismatched
FROM j WHERE rb IS NULL OR sb IS NULL OR diffs <> ''
"""


def _batch_submissions(spark: SparkSession, root: str) -> DataFrame:
    return leaders.submissions_with_batch(_messages(spark, root), dedupe=False)


def community_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """The five leaders per 30-second batch and community, each submission counting
    for the community whose listing last showed it."""
    messages, listings = load(spark, root, "messages", "listings")
    rows = leaders.with_community(leaders.submissions_with_batch(messages, dedupe=False), listings)
    return leaders.batch_summary(rows, ("batch_id", "community"))


def most_upvoted_author(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the author with the greatest maximum upvotes."""
    return leaders.most_upvoted_author(_batch_submissions(spark, root))


def higher_downvotes_title(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the title of the row with most downvotes."""
    return leaders.higher_downvotes_title(_batch_submissions(spark, root))


def most_num_comments_title(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the title of the row with most comments."""
    return leaders.most_num_comments_title(_batch_submissions(spark, root))


def highest_score_title(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the title of the row with the highest score."""
    return leaders.highest_score_title(_batch_submissions(spark, root))


def highest_comment_karma_author(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, the author of the row with the highest comment karma."""
    return leaders.highest_comment_karma_author(_batch_submissions(spark, root))


def payload_to_string(spark: SparkSession, root: str) -> DataFrame:
    """Submission-topic payloads as text with their record time."""
    from ..functions.messages import payload_text
    recs = ops.distinct_records(ops.topic_records(_messages(spark, root), schemas.SUBMISSION_TOPIC))
    return recs.select(payload_text(F.col("value")).alias("value"), "timestamp")


def flatten_record(spark: SparkSession, root: str) -> DataFrame:
    """Decoded submissions as twelve top-level columns (the record, then timestamp)."""
    return ops.decode_messages(_messages(spark, root)).select(*schemas.SUBMISSION_FIELDS, "timestamp")


def _profile_text(name: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' "
            f"THEN json_extract_string(j, '$.{name}') END AS {name}")


# Decoded profile records (one per distinct record), as DuckDB SQL.
DECODED_PROFILES_CTE = f"""
precs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM messages WHERE topic = 'forum.profiles'
), profiles AS (
  SELECT "partition", "offset", "timestamp",
         {_profile_text('name')},
         {_int_field('subscribers', 'BIGINT')}, {_int_field('active_users', 'BIGINT')},
         {_profile_text('description')},
         CASE WHEN json_type(j, '$.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(json_extract_string(j, '$.created_utc') AS DOUBLE) END AS created_utc,
         {_profile_text('url')},
         CASE WHEN json_type(j, '$.nsfw') = 'BOOLEAN'
              THEN CAST(json_extract_string(j, '$.nsfw') AS BOOLEAN) END AS nsfw,
         CASE WHEN json_type(j, '$.rules') = 'ARRAY'
              THEN CAST(json_extract_string(j, '$.rules[*]') AS VARCHAR[]) END AS rules
  FROM precs
)"""

DECODE_PROFILES_SQL = f"WITH {DECODED_PROFILES_CTE} SELECT * FROM profiles"

SUBSCRIBER_GROWTH_SQL = f"""
WITH {DECODED_PROFILES_CTE},
d AS (SELECT name, DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER) AS day,
             arg_max(subscribers, ("timestamp", "partition", "offset")) AS subscribers
      FROM profiles WHERE name IS NOT NULL AND subscribers IS NOT NULL GROUP BY 1, 2)
SELECT name, day, subscribers, subscribers - lag(subscribers) OVER (PARTITION BY name ORDER BY day) AS change
FROM d
"""

DEDUP_MESSAGES_SQL = f"""
WITH {DECODED_SUBMISSIONS_CTE},
r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages WHERE topic = 'forum.submissions'),
k AS (SELECT "partition", "offset" FROM (
        SELECT "partition", "offset", value, "timestamp",
               lag("timestamp") OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS prev
        FROM r) x
      WHERE value IS NULL OR prev IS NULL OR epoch_us("timestamp") - epoch_us(prev) > 30000000)
SELECT d."partition", d."offset", d."timestamp", d.id, d.title, d.author, d.post_time, d.upvotes, d.downvotes,
       d.num_comments, d.score, d.comment_karma, d.first_level_comments_count, d.second_level_comments_count
FROM decoded d JOIN k USING ("partition", "offset")
"""

UNKNOWN_FIELDS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "timestamp",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN json_keys(decode(value)) END AS keys
  FROM messages WHERE topic IN ('forum.submissions', 'forum.profiles')
), f AS (
  SELECT DISTINCT topic, "timestamp", rowid_, unnest(keys) AS field
  FROM (SELECT *, row_number() OVER () AS rowid_ FROM r WHERE keys IS NOT NULL) x
)
SELECT topic, field, count(*) AS records, min("timestamp") AS first_seen FROM f
WHERE NOT ((topic = 'forum.submissions' AND field IN ('id', 'title', 'author', 'post_time', 'upvotes',
             'downvotes', 'num_comments', 'score', 'comment_karma', 'first_level_comments_count',
             'second_level_comments_count'))
        OR (topic = 'forum.profiles' AND field IN ('name', 'subscribers', 'active_users', 'description',
             'created_utc', 'url', 'nsfw', 'rules')))
GROUP BY topic, field
"""

DECODE_QUALITY_HOURLY_SQL = f"""
WITH {DECODED_SUBMISSIONS_CTE}, {DECODED_PROFILES_CTE},
n AS (
  SELECT 'forum.submissions' AS topic, "timestamp", 11 AS fields,
         (id IS NULL)::INT + (title IS NULL)::INT + (author IS NULL)::INT + (post_time IS NULL)::INT
         + (upvotes IS NULL)::INT + (downvotes IS NULL)::INT + (num_comments IS NULL)::INT
         + (score IS NULL)::INT + (comment_karma IS NULL)::INT + (first_level_comments_count IS NULL)::INT
         + (second_level_comments_count IS NULL)::INT AS nulls
  FROM decoded
  UNION ALL
  SELECT 'forum.profiles', "timestamp", 8,
         (name IS NULL)::INT + (subscribers IS NULL)::INT + (active_users IS NULL)::INT
         + (description IS NULL)::INT + (created_utc IS NULL)::INT + (url IS NULL)::INT
         + (nsfw IS NULL)::INT + (rules IS NULL)::INT
  FROM profiles)
SELECT topic, make_timestamp(CAST(floor(epoch_us("timestamp") / 3600000000) * 3600000000 AS BIGINT)) AS hour,
       count(*) AS records, count(*) FILTER (WHERE nulls = 0) AS "full",
       count(*) FILTER (WHERE nulls > 0 AND nulls < fields) AS partial,
       count(*) FILTER (WHERE nulls = fields) AS unparsed
FROM n GROUP BY 1, 2
"""


LEADER_COUNTS_SQL = f"""
WITH s AS ({BATCH_SUMMARY_SQL}),
u AS (SELECT most_upvoted_author AS author, 1 AS u, 0 AS k FROM s
      UNION ALL SELECT highest_comment_karma_author, 0, 1 FROM s)
SELECT author, CAST(sum(u) AS BIGINT) AS upvote_batches, CAST(sum(k) AS BIGINT) AS karma_batches
FROM u WHERE author IS NOT NULL GROUP BY author
"""


def leader_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many 30-second batches each author led, by upvotes and by comment karma."""
    return leaders.leader_counts(batch_summary(spark, root))
