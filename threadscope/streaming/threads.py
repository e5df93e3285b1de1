"""Comment counts per post, kept current while comments land in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.landing import read_stream_table
from ..sources.sinks import overwrite_batch, read_batches

CHANGES = "submission_id STRING, first_level INT, second_level INT, waiting INT"


def thread_changes(comments: DataFrame) -> DataFrame:
    """What each landing comment changes in its post's counts, as a stream.

    A comment is counted when it lands: as a first-level comment, or as a reply that
    waits for its parent. The join of replies with parents keeps both sides in state,
    so it finds each pair once, whichever side lands first; then the reply waits no
    longer, and is on the second level if its parent is on the first. Copies of a
    comment change nothing.
    """
    known = (comments.select("submission_id", "comment_id", "parent_id")
             .dropDuplicates(["submission_id", "comment_id"]))
    top = F.col("parent_id").isNull()

    def change(first: object, second: object, waiting: object) -> list:
        values = {"first_level": first, "second_level": second, "waiting": waiting}
        return ["submission_id", *[(F.lit(v) if isinstance(v, int) else v.cast("int")).alias(k) for k, v in values.items()]]

    replies = known.where(~top).select(F.col("submission_id").alias("post"), F.col("parent_id").alias("parent"))
    met = known.join(replies, (F.col("submission_id") == F.col("post")) & (F.col("comment_id") == F.col("parent")))
    return known.select(*change(top, 0, ~top)).unionByName(met.select(*change(0, top, -1)))


def start_thread_changes(comments: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write every change to ``path``, where readers see it exactly once."""
    return (thread_changes(comments).writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def start_thread_counts(spark: SparkSession, changes_path: str, updates_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Sum the changes up in state and write a post's new counts whenever they change."""
    totals = (read_stream_table(spark, changes_path, CHANGES).groupBy("submission_id")
              .agg(*[F.sum(c).cast("int").alias(c) for c in ("first_level", "second_level", "waiting")]))
    return (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: overwrite_batch(batch, updates_path, batch_id))
            .trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def current_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    """Every post's latest counts."""
    latest = (read_batches(spark, updates_path, f"{CHANGES}, batch_id BIGINT").groupBy("submission_id")
              .agg(F.max_by(F.struct("first_level", "second_level", "waiting"), "batch_id").alias("latest")))
    return latest.select("submission_id", "latest.*")


def count_landed_threads(spark: SparkSession, comments_path: str, folder: str, **options) -> DataFrame:
    """Take in all comments that have landed and return every post's counts. Called
    again with the same ``folder``, it takes in what is new."""
    finite = {"availableNow": True}
    comments = read_stream_table(spark, comments_path, "comment_id STRING, submission_id STRING, parent_id STRING", **options)
    start_thread_changes(comments, f"{folder}/changes", f"{folder}/changing", finite).awaitTermination()
    start_thread_counts(spark, f"{folder}/changes", f"{folder}/updates", f"{folder}/counting", finite).awaitTermination()
    return current_counts(spark, f"{folder}/updates")
