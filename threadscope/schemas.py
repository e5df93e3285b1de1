"""Every record and landing-table schema, declared once.

Reading with a declared schema (never inference) keeps batch jobs, streams and
sinks in step: a column type is changed here and nowhere else.
"""

from pyspark.sql import types as T

# --- landed tables --------------------------------------------------------

LISTINGS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("community", T.StringType()),
    T.StructField("hot_rank", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("ups", T.IntegerType()),
    T.StructField("downs", T.IntegerType()),
    T.StructField("num_comments", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
])

AUTHORS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("comment_karma", T.IntegerType()),
    T.StructField("link_karma", T.IntegerType()),
    T.StructField("created_utc", T.DoubleType()),
])

COMMENTS = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("submission_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
])

COMMUNITIES = T.StructType([
    T.StructField("display_name", T.StringType()),
    T.StructField("subscribers", T.LongType()),
    T.StructField("active_user_count", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("url", T.StringType()),
    T.StructField("over18", T.BooleanType()),
])

RULES = T.StructType([
    T.StructField("community", T.StringType()),
    T.StructField("rule_rank", T.IntegerType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("kind", T.StringType()),
])

# One record of a topic as it sits in the log: the envelope plus its position.
MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

STORED_RESULTS = T.StructType([
    T.StructField("batch_id", T.DoubleType()),
    T.StructField("most_upvoted_author", T.StringType()),
    T.StructField("higher_downvotes_title", T.StringType()),
    T.StructField("most_num_comments_title", T.StringType()),
    T.StructField("highest_score_title", T.StringType()),
    T.StructField("highest_comment_karma_author", T.StringType()),
])

LANDING = {
    "listings": LISTINGS,
    "authors": AUTHORS,
    "comments": COMMENTS,
    "communities": COMMUNITIES,
    "rules": RULES,
    "messages": MESSAGES,
    "stored_results": STORED_RESULTS,
}

# --- records carried in messages -------------------------------------------

SUBMISSION_TOPIC = "forum.submissions"
PROFILE_TOPIC = "forum.profiles"

# The submission record: one observation of a post, eleven fields.
SUBMISSION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("post_time", T.LongType()),
    T.StructField("upvotes", T.IntegerType()),
    T.StructField("downvotes", T.IntegerType()),
    T.StructField("num_comments", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("comment_karma", T.IntegerType()),
    T.StructField("first_level_comments_count", T.IntegerType()),
    T.StructField("second_level_comments_count", T.IntegerType()),
])
SUBMISSION_FIELDS = [f.name for f in SUBMISSION.fields]

# What the JSON parser is asked for: post_time is read as a double so that both
# the integer and the float spelling of epoch seconds parse; it is narrowed to
# BIGINT afterwards.
SUBMISSION_WIRE = T.StructType([
    T.StructField(f.name, T.DoubleType() if f.name == "post_time" else f.dataType)
    for f in SUBMISSION.fields
])

PROFILE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("subscribers", T.LongType()),
    T.StructField("active_users", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("url", T.StringType()),
    T.StructField("nsfw", T.BooleanType()),
    T.StructField("rules", T.ArrayType(T.StringType())),
])
PROFILE_FIELDS = [f.name for f in PROFILE.fields]

TOPIC_FIELDS = {SUBMISSION_TOPIC: SUBMISSION_FIELDS, PROFILE_TOPIC: PROFILE_FIELDS}

# The stored per-batch summary.
SUMMARY_LABELS = [
    "most_upvoted_author",
    "higher_downvotes_title",
    "most_num_comments_title",
    "highest_score_title",
    "highest_comment_karma_author",
]
SUMMARY = T.StructType(
    [T.StructField("batch_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SUMMARY_LABELS]
)

# The raw submissions table: the decoded record with its log position.
RAW_SUBMISSIONS = T.StructType(
    [T.StructField("batch_id", T.LongType()),
     T.StructField("partition", T.IntegerType()),
     T.StructField("offset", T.LongType())]
    + list(SUBMISSION.fields)
    + [T.StructField("timestamp", T.TimestampType())]
)
