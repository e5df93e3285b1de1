"""Per-batch leaders over decoded submissions.

A batch is the 30-second epoch window of the record's timestamp when working
over a stored log, or a micro-batch inside a stream. A late record joins the
batch of its own timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .. import schemas
from ..functions.leaders import LEADER_SPECS, leader_columns
from ..functions.messages import decoded_submissions
from ..functions.timeutil import batch_id_of
from .messages import distinct_records, topic_records
from .ordered import blocked_running_max

BATCH_SECONDS = 30


def submissions_with_batch(messages: DataFrame, seconds: int = BATCH_SECONDS,
                           dedupe: bool = True) -> DataFrame:
    """Decoded submission records with ``batch_id`` = floor(epoch s / ``seconds``).

    With ``dedupe`` false, landing copies of one record (same topic, partition
    and offset, identical bytes) are kept; callers whose result does not
    depend on multiplicity (max, leaders) skip the de-duplication shuffle.
    """
    records = topic_records(messages, schemas.SUBMISSION_TOPIC)
    if dedupe:
        records = distinct_records(records)
    return (decoded_submissions(records)
            .withColumn("batch_id", batch_id_of(F.col("timestamp"), seconds)))


def batch_summary(submissions: DataFrame, by: list[str] | tuple[str, ...] = ("batch_id",),
                  specs=LEADER_SPECS) -> DataFrame:
    """One row per group of ``by`` with the five leader labels.

    With an empty ``by`` (inside a micro-batch) it returns one row for a
    non-empty input and one row of nulls for an empty one; callers skip empty
    batches before writing.
    """
    cols = leader_columns(specs)
    if by:
        return submissions.groupBy(*by).agg(*cols)
    return submissions.agg(*cols)


def with_community(submissions: DataFrame, listings: DataFrame) -> DataFrame:
    """Add each submission's ``community``: that of the latest poll, at or before
    the record's time, that listed its post. Within a poll time the greatest poll
    id, the best rank and the first name decide. Null where no such poll exists.

    Polls and records of a post are scanned together in order of time, cut by the
    hour, so neither a post with a long history nor records without an id meet in
    one task.
    """
    place = F.struct(-F.col("poll_id"), F.col("hot_rank"), F.col("community"))
    listed = (listings.where(F.col("id").isNotNull() & F.col("polled_at").isNotNull())
              .groupBy("id", F.col("polled_at").alias("_at")).agg(F.min_by("community", place).alias("_name"))
              .select("id", "_at", F.struct("_at", "_name").alias("_listed"), F.lit(False).alias("_record"),
                      F.lit(0).cast("bigint").alias("_spread")))
    alone = F.when(F.col("id").isNull(), F.xxhash64("partition", "offset")).otherwise(0)
    records = submissions.select("*", F.col("timestamp").alias("_at"), F.lit(True).alias("_record"),
                                 alone.alias("_spread"))
    found = blocked_running_max(records.unionByName(listed, allowMissingColumns=True), ["id", "_spread"],
                                F.floor(F.unix_seconds("_at") / 3600), ["_at", "_record"], "_listed", "_latest")
    return found.where("_record").select(*submissions.columns, F.col("_latest._name").alias("community"))


def author_max_upvotes(submissions: DataFrame, by: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Each author's largest upvotes per group (the maximum, not the sum).
    Null authors form one group."""
    return (submissions.groupBy(*by, "author")
            .agg(F.max("upvotes").alias("max_upvotes")))


def batch_row_count(records: DataFrame, by: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Records per group, decodable or not."""
    return records.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"))


def most_upvoted_author(submissions: DataFrame, by=("batch_id",)) -> DataFrame:
    return batch_summary(submissions, by, [LEADER_SPECS[0]])


def higher_downvotes_title(submissions: DataFrame, by=("batch_id",)) -> DataFrame:
    return batch_summary(submissions, by, [LEADER_SPECS[1]])


def most_num_comments_title(submissions: DataFrame, by=("batch_id",)) -> DataFrame:
    return batch_summary(submissions, by, [LEADER_SPECS[2]])


def highest_score_title(submissions: DataFrame, by=("batch_id",)) -> DataFrame:
    return batch_summary(submissions, by, [LEADER_SPECS[3]])


def highest_comment_karma_author(submissions: DataFrame, by=("batch_id",)) -> DataFrame:
    return batch_summary(submissions, by, [LEADER_SPECS[4]])


def leader_counts(summary: DataFrame) -> DataFrame:
    """Per author: batches led by upvotes and batches led by comment karma.
    Null leaders (a batch whose winning row has no author) are not counted."""
    up = summary.select(F.col("most_upvoted_author").alias("author"), F.lit(1).alias("_u"), F.lit(0).alias("_k"))
    karma = summary.select(F.col("highest_comment_karma_author").alias("author"), F.lit(0).alias("_u"),
                           F.lit(1).alias("_k"))
    return (up.unionByName(karma).where(F.col("author").isNotNull())
            .groupBy("author")
            .agg(F.sum("_u").cast("bigint").alias("upvote_batches"),
                 F.sum("_k").cast("bigint").alias("karma_batches")))
