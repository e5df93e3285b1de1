"""Producer-side jobs: enriched submissions and community profiles published
as JSON messages, and the poll-by-poll snapshot stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..functions.messages import encode_record
from ..operators import enrich as eops
from ..session import cut_lineage, workspace
from ..sources.landing import read_stream_table, read_table, table_path
from ..sources.sinks import publish_topic, read_batches
from ..streaming.polls import CLOSINGS, PATIENCE_SECONDS, close_polls, whole_polls
from ..streaming.store import POLL_SUMMARY, start_poll_store

SUBMISSION_OUT = ["poll_id", "community", "hot_rank", "id", "title", "author", "post_time", "upvotes",
                  "downvotes", "num_comments", "score", "comment_karma", "first_level_comments_count",
                  "second_level_comments_count"]


def submissions_to_publish(listings: DataFrame, authors: DataFrame, comments: DataFrame,
                           watched=eops.WATCHED, n: int = 10) -> DataFrame:
    """The watched communities' top ``n`` per poll, enriched, with the JSON value."""
    return enriched_messages(eops.hot_top_n(eops.filter_communities(listings, watched), n), authors, comments)


def enriched_messages(top: DataFrame, authors: DataFrame, comments: DataFrame) -> DataFrame:
    """Listing rows as submission records with their JSON value. Only the threads
    of these posts are counted."""
    posts = top.select(F.col("id").alias("submission_id")).distinct()
    rows = eops.enrich(top, authors, comments.join(posts, "submission_id", "left_semi")).select(*SUBMISSION_OUT)
    return rows.withColumn("value", encode_record(*schemas.SUBMISSION_FIELDS))


def profiles_to_publish(communities: DataFrame, rules: DataFrame, watched=eops.WATCHED) -> DataFrame:
    """Profiles of the watched communities with the JSON value."""
    prof = eops.community_profile(eops.filter_communities(communities, watched, "display_name"), rules)
    return prof.withColumn("value", encode_record(*schemas.PROFILE_FIELDS))


def publish_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish submission messages to the ``forum.submissions`` topic folder."""
    ws = workspace(spark, "publish_submissions")
    rows = submissions_to_publish(*[read_table(spark, root, t) for t in ("listings", "authors", "comments")])
    rows.write.parquet(f"{ws}/rows")
    written = spark.read.parquet(f"{ws}/rows")
    publish_topic(written.select("value"), f"{ws}/topics", schemas.SUBMISSION_TOPIC)
    return written


def publish_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish profile messages to the ``forum.profiles`` topic folder."""
    ws = workspace(spark, "publish_profiles")
    rows = profiles_to_publish(read_table(spark, root, "communities"), read_table(spark, root, "rules"))
    rows.write.parquet(f"{ws}/rows")
    written = spark.read.parquet(f"{ws}/rows")
    publish_topic(written.select("value"), f"{ws}/topics", schemas.PROFILE_TOPIC)
    return written


PUBLISHED = "topic STRING, poll_id BIGINT, community STRING, id STRING, timestamp TIMESTAMP, value BINARY"


def start_snapshot_stream(spark: SparkSession, listings_path: str, root: str, out_path: str, checkpoint: str,
                          closings_path: str, trigger: dict | None = None, watched=eops.WATCHED, n: int = 10,
                          max_files_per_trigger: int | None = None, patience_seconds: int = PATIENCE_SECONDS):
    """Publish every poll of a stream of landed listings, whole and once.

    Messages go to one folder per topic below ``out_path``. The file sink's log shows
    each file to readers exactly once, also after a restart, and all messages of a
    poll's topic lie in one file, so whoever reads on meets the poll whole. The
    default trigger fires every 30 seconds, like the poller's cadence. Karma, thread
    counts and profiles are those of the tables below ``root`` at the start.
    """
    listings = read_stream_table(spark, listings_path, schemas.LISTINGS, "parquet", max_files_per_trigger)
    close_polls(spark, spark.createDataFrame([], CLOSINGS), closings_path)
    closings = read_stream_table(spark, closings_path, CLOSINGS)
    polls = whole_polls(listings, closings, tuple(watched), n, patience_seconds)
    # Counted once, not in every micro-batch.
    counts = cut_lineage(eops.thread_depth_counts(read_table(spark, root, "comments")))
    rows = eops.attach_thread_counts(eops.author_karma(eops.project_submission(polls), read_table(spark, root, "authors")),
                                     counts)
    profiles = profiles_to_publish(read_table(spark, root, "communities"), read_table(spark, root, "rules"), watched)
    submission = ~F.col("profile")
    value = F.when(submission, encode_record(*schemas.SUBMISSION_FIELDS)).otherwise(F.col("profile_value"))
    messages = (rows.join(profiles.select("name", F.col("value").alias("profile_value")),
                          ~submission & (F.col("community") == F.col("name")), "left")
                .select(F.when(submission, schemas.SUBMISSION_TOPIC).otherwise(schemas.PROFILE_TOPIC).alias("topic"),
                        "poll_id", "community", F.when(submission, F.col("id")).alias("id"),
                        F.col("polled_at").alias("timestamp"), value.alias("value"))
                .where(F.col("value").isNotNull()))
    return (messages.repartition("poll_id").writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).partitionBy("topic")
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def publish_stored_polls(spark: SparkSession, listings_path: str, root: str, folder: str, **options) -> DataFrame:
    """Publish all polls that have landed and return the messages.

    The stream first reads all files; then every poll in them is closed, and a second
    run from the same checkpoint publishes those that were still held. Called again
    with the same ``folder``, it goes on after the last finished micro-batch.
    """
    def run() -> None:
        start_snapshot_stream(spark, listings_path, root, f"{folder}/topics", f"{folder}/publisher",
                              f"{folder}/closings", trigger={"availableNow": True}, **options).awaitTermination()

    run()
    close_polls(spark, spark.read.schema(schemas.LISTINGS).parquet(listings_path), f"{folder}/closings")
    run()
    return read_published(spark, f"{folder}/topics")


def read_published(spark: SparkSession, out_path: str) -> DataFrame:
    """All messages that the snapshot stream published to both topic folders."""
    return spark.read.schema(PUBLISHED).parquet(out_path)


def poll_snapshot_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every poll's submissions and profiles, published from a stream of listings."""
    messages = publish_stored_polls(spark, table_path(root, "listings"), root, workspace(spark, "poll_snapshot_stream"))
    return messages.select("topic", "poll_id", "community", "id", "value")


def summarise_published(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Store the submissions published below ``folder`` and return one row per poll:
    its stored ``submissions`` and their five leaders. Goes on where it stopped."""
    messages = read_stream_table(spark, f"{folder}/topics", PUBLISHED).where(F.col("topic") == schemas.SUBMISSION_TOPIC)
    start_poll_store(messages, f"{folder}/raw", f"{folder}/summary", f"{folder}/store", trigger={"availableNow": True},
                     **options).awaitTermination()
    return read_batches(spark, f"{folder}/summary", f"{POLL_SUMMARY}, batch_id BIGINT").drop("batch_id")


def listings_to_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The whole flow: polls published from landed listings, read back from their
    topic, stored, and summed up poll by poll."""
    folder = workspace(spark, "listings_to_summaries")
    publish_stored_polls(spark, table_path(root, "listings"), root, folder)
    return summarise_published(spark, folder)


def publish_topics(spark: SparkSession, root: str) -> DataFrame:
    """Publish submissions and profiles to their two topic folders in one run
    and return what the folders hold (topic, value)."""
    ws = workspace(spark, "publish_topics")
    subs = submissions_to_publish(*[read_table(spark, root, t) for t in ("listings", "authors", "comments")])
    profs = profiles_to_publish(read_table(spark, root, "communities"), read_table(spark, root, "rules"))
    publish_topic(subs.select("value"), f"{ws}/topics", schemas.SUBMISSION_TOPIC)
    publish_topic(profs.select("value"), f"{ws}/topics", schemas.PROFILE_TOPIC)
    return spark.read.schema("value BINARY, topic STRING").parquet(f"{ws}/topics").select("topic", "value")


# One row per poll: submissions and leaders over the watched communities' first ten
# posts. Thread counts do not decide any leader, so they are left out.
LISTINGS_TO_SUMMARIES_SQL = """
WITH rows AS (
  SELECT DISTINCT poll_id, community, hot_rank, id, title, author, ups, downs, num_comments, score
  FROM listings WHERE community IN ('TerraceTalk', 'OffsideWire')
), top AS (
  SELECT r.*, coalesce(a.comment_karma, 0) AS karma
  FROM rows r LEFT JOIN authors a ON a.name = r.author
  QUALIFY row_number() OVER (PARTITION BY poll_id, community ORDER BY hot_rank, id) <= 10
)
SELECT poll_id, count(*) AS submissions,
  list(author ORDER BY ups DESC NULLS LAST, author ASC NULLS LAST)[1] AS most_upvoted_author,
  list(title ORDER BY downs DESC NULLS LAST, title ASC NULLS LAST)[1] AS higher_downvotes_title,
  list(title ORDER BY num_comments DESC NULLS LAST, title ASC NULLS LAST)[1] AS most_num_comments_title,
  list(title ORDER BY score DESC NULLS LAST, title ASC NULLS LAST)[1] AS highest_score_title,
  list(author ORDER BY karma DESC NULLS LAST, author ASC NULLS LAST)[1] AS highest_comment_karma_author
FROM top GROUP BY poll_id
"""
