"""The storing stream: every decoded submission appended to the raw table,
then one summary row per micro-batch.

Replay safety: the raw write replaces the micro-batch's own partition, and the
summary write keeps the first row per batch id, so a batch replayed after a
crash (same id, same rows) leaves both tables as an uninterrupted run would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.leaders import leader_columns
from ..functions.messages import decoded_submissions
from ..operators.leaders import batch_summary
from ..sources.sinks import has_data, drop_batch, guard_fresh_checkpoint, overwrite_batch, read_batches

RAW_COLUMNS = [f.name for f in schemas.RAW_SUBMISSIONS.fields if f.name != "batch_id"]


def store_batch(batch: DataFrame, batch_id: int, raw_path: str, summary_path: str | None = None,
                on_error: str = "raise", quarantine_path: str | None = None,
                between_writes: Callable[[int], None] | None = None) -> None:
    """Process one micro-batch: skip it when empty, append raw rows, then
    write its summary. ``on_error='quarantine'`` diverts a failing batch's
    rows to the quarantine table (and out of the raw table) and lets the
    stream go on; the default re-raises, so the batch is retried on restart."""
    batch = batch.persist()
    raw_written = False
    try:
        if batch.isEmpty():
            return
        overwrite_batch(batch.select(*RAW_COLUMNS), raw_path, batch_id)
        raw_written = True
        if between_writes is not None:
            between_writes(batch_id)
        if summary_path and not has_data(batch.sparkSession, f"{summary_path}/batch_id={batch_id}"):
            # First write wins: a replayed batch finds its summary partition and
            # leaves it; checking one partition keeps this O(1) per batch.
            row = batch_summary(batch, by=()).select(*schemas.SUMMARY_LABELS)
            row.write.mode("append").parquet(f"{summary_path}/batch_id={batch_id}")
    except Exception:
        if on_error != "quarantine" or not quarantine_path:
            raise
        # The whole batch moves to quarantine: its raw partition, written
        # above in this call, is taken back so no row is stored twice.
        overwrite_batch(batch.select(*RAW_COLUMNS), quarantine_path, batch_id)
        if raw_written:
            drop_batch(batch.sparkSession, raw_path, batch_id)
    finally:
        batch.unpersist()


def start_store(records: DataFrame, raw_path: str, checkpoint: str, summary_path: str | None = None,
                trigger: dict | None = None, on_error: str = "raise",
                quarantine_path: str | None = None,
                between_writes: Callable[[int], None] | None = None,
                query_name: str | None = None) -> StreamingQuery:
    """Start the storing query over decoded submission records.

    A fresh checkpoint against non-empty raw or summary tables is refused.
    """
    spark = records.sparkSession
    guard_fresh_checkpoint(spark, checkpoint, raw_path, *([summary_path] if summary_path else []))

    def process(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, raw_path, summary_path, on_error, quarantine_path, between_writes)

    writer = (records.writeStream.outputMode("append").foreachBatch(process)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "0 seconds"})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


REPORT = "batch_id BIGINT, row_count BIGINT, undecodable BIGINT, " + ", ".join(
    f"{label} STRING" for label in schemas.SUMMARY_LABELS)


def start_reported_store(records: DataFrame, raw_path: str, report_path: str, checkpoint: str,
                         trigger: dict | None = None, tell: Callable[[dict], None] | None = None) -> StreamingQuery:
    """Store decoded submissions and report every micro-batch as it ends, an empty one
    included: its rows, those without any readable field, and its five leaders.

    The figures are observed while the rows are written, so they cost no job of their
    own. Reports are kept one per batch id; a replayed batch replaces its own. ``tell``
    also gets each report, for a log or an alarm.
    """
    spark = records.sparkSession
    guard_fresh_checkpoint(spark, checkpoint, raw_path, report_path)
    readable = F.coalesce(*[F.col(name).cast("string") for name in schemas.SUBMISSION_FIELDS])

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        overwrite_batch(batch.select(*RAW_COLUMNS).observe(
            seen, F.count(F.lit(1)).alias("row_count"), F.count_if(readable.isNull()).alias("undecodable"),
            *leader_columns()), raw_path, batch_id)
        report = {"batch_id": batch_id, **seen.get}
        overwrite_batch(batch.sparkSession.createDataFrame([report], REPORT).drop("batch_id"), report_path, batch_id)
        if tell is not None:
            tell(report)

    return (records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def read_reports(spark, report_path: str) -> DataFrame:
    """One row per micro-batch that has ended."""
    return read_batches(spark, report_path, REPORT).select("batch_id", "row_count", "undecodable", *schemas.SUMMARY_LABELS)


POLL_ROWS = "poll_id BIGINT, community STRING, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in schemas.SUBMISSION) + ", timestamp TIMESTAMP"
POLL_SUMMARY = "poll_id BIGINT, submissions BIGINT, " + ", ".join(f"{label} STRING" for label in schemas.SUMMARY_LABELS)


def start_poll_store(messages: DataFrame, raw_path: str, summary_path: str, checkpoint: str,
                     trigger: dict | None = None,
                     between_writes: Callable[[int], None] | None = None) -> StreamingQuery:
    """Store published submissions and name each poll's five leaders.

    ``messages`` is a stream of the submissions topic in which every poll stands whole
    in one micro-batch. Its decoded rows are stored first, and its leaders are chosen
    among the stored rows. Both writes replace the micro-batch's own partition, so a
    batch that is replayed after a crash changes no row.
    """
    spark = messages.sparkSession
    guard_fresh_checkpoint(spark, checkpoint, raw_path, summary_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, raw_path, batch_id)
        if between_writes is not None:
            between_writes(batch_id)
        own = f"{raw_path}/batch_id={batch_id}"
        if has_data(spark, own):
            stored = batch.sparkSession.read.schema(POLL_ROWS).parquet(own)
            overwrite_batch(stored.groupBy("poll_id").agg(F.count("*").alias("submissions"), *leader_columns()),
                            summary_path, batch_id)

    return (decoded_submissions(messages, keep=("poll_id", "community")).writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def read_raw(spark, raw_path: str) -> DataFrame:
    return read_batches(spark, raw_path, schemas.RAW_SUBMISSIONS).select("batch_id", *RAW_COLUMNS)


def read_quarantined(spark, quarantine_path: str, raw_path: str) -> DataFrame:
    """Quarantined rows. A batch that was stored after all, when a crash made the stream
    take it up again, is not among them."""
    stored = read_raw(spark, raw_path).select("batch_id").distinct()
    return read_raw(spark, quarantine_path).join(stored, "batch_id", "left_anti")


def read_summaries(spark, summary_path: str) -> DataFrame:
    return read_batches(spark, summary_path, schemas.SUMMARY).select(*[f.name for f in schemas.SUMMARY.fields])
