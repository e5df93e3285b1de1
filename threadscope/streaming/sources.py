"""Streaming sources: the topic log (Kafka, or landed envelope files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..functions.messages import decoded_submissions
from ..operators.messages import RECORD_KEY
from ..sources.landing import read_stream_table
from ..sources.sinks import has_data


def topic_stream(spark: SparkSession, path: str | None, fmt: str = "parquet",
                 options: dict[str, str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelopes (topic, partition, offset, timestamp, value) as a stream.

    With ``fmt='kafka'`` the broker options (``kafka.bootstrap.servers``,
    ``subscribe``, ``startingOffsets``) come in ``options``; otherwise landed
    envelope files are read from ``path``, earliest first.
    """
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**(options or {})).load()
        return raw.select("topic", "partition", "offset", "timestamp", "value")
    return read_stream_table(spark, path, schemas.MESSAGES, fmt, max_files_per_trigger)


def unique_records(stream: DataFrame) -> DataFrame:
    """Drop landing copies of a record; seen keys live in the checkpoint's state store."""
    return stream.dropDuplicates(RECORD_KEY)


def submission_records(stream: DataFrame, dedupe: bool = True) -> DataFrame:
    recs = stream.where(F.col("topic") == schemas.SUBMISSION_TOPIC)
    return unique_records(recs) if dedupe else recs


def decoded_submission_stream(stream: DataFrame, dedupe: bool = True) -> DataFrame:
    """partition, offset, the eleven submission fields and timestamp."""
    return decoded_submissions(submission_records(stream, dedupe))


def settle_starts(log: DataFrame, path: str, starting: str | dict[int, str | int] = "latest") -> DataFrame:
    """Where delivery of a live log begins: ``partition`` and ``first_offset``.

    ``starting`` is 'earliest', 'latest', or a map of partition to one of these or
    to an offset. The ends of ``log`` are read once, before the stream first starts,
    and kept at ``path``; a restart finds them there, so 'latest' goes on meaning the
    end at the first start. A partition without a row is delivered whole: that is
    'earliest', and also 'latest' for one that had no records yet. (Kafka does this
    itself with ``startingOffsets``.)
    """
    spark = log.sparkSession
    if not has_data(spark, path):
        asked = starting if isinstance(starting, dict) else {}
        ends = log.groupBy("partition").agg((F.max("offset") + 1).alias("first_offset"))
        if starting != "latest":
            ends = ends.where(F.col("partition").isin([p for p, at in asked.items() if at == "latest"]))
        given = [(p, at) for p, at in asked.items() if at not in ("earliest", "latest")]
        # One row per log partition, in one file that appears whole or not at all.
        (ends.unionByName(spark.createDataFrame(given, "partition int, first_offset bigint"))
         .coalesce(1).write.mode("overwrite").parquet(path))
    return spark.read.schema("partition int, first_offset bigint").parquet(path)


def from_starts(stream: DataFrame, starts: DataFrame) -> DataFrame:
    """The records of ``stream`` at or after their partition's settled start."""
    # At most one row per log partition, whatever the log holds.
    return (stream.join(F.broadcast(starts), "partition", "left")
            .where(F.col("offset") >= F.coalesce("first_offset", F.lit(0)))
            .select(*stream.columns))
