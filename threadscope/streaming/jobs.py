"""Runnable streaming jobs over the landed tables.

Each job runs its stream to the end of what has landed
(``availableNow``) in a fresh folder under ``spark.checkpoint.dir`` and returns
the final content of its sink. In production the same ``start_*`` functions run
with a processing-time trigger against Kafka and a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..functions.timeutil import MICROS_PER_SECOND, truncate_micros
from ..session import workspace
from ..sources.landing import read_table, table_path
from ..sources.topic_log import TopicLog
from ..sources.sinks import discard, overwrite_batch, read_batches
from . import store, threads
from .sources import decoded_submission_stream, topic_stream, unique_records

FINITE = {"availableNow": True}
DECODED_COLUMNS = [*schemas.SUBMISSION_FIELDS, "timestamp"]


def _messages_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return topic_stream(spark, table_path(root, "messages"), max_files_per_trigger=max_files_per_trigger)


def store_raw_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Stream the submissions topic into the raw table (partitioned by micro-batch)."""
    ws = workspace(spark, "store_raw_submissions")
    records = decoded_submission_stream(_messages_stream(spark, root))
    q = store.start_store(records, f"{ws}/raw", f"{ws}/checkpoint", trigger=FINITE)
    q.awaitTermination()
    return store.read_raw(spark, f"{ws}/raw")


def start_console_log(records: DataFrame, log_path: str, checkpoint: str, trigger=None):
    """Print every record in full, as one JSON line, as it arrives.

    Executors keep the records at ``log_path`` (one partition per micro-batch,
    replaced on replay) and print them from there on their own consoles, so no
    micro-batch is gathered in one place. A replayed micro-batch prints again.
    """

    def print_lines(rows) -> None:
        for row in rows:
            # One write a line: other tasks print to the same console.
            print(row.line + "\n", end="", flush=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, log_path, batch_id)
        written = read_batches(batch.sparkSession, log_path, schemas.RAW_SUBMISSIONS)
        line = F.to_json(F.struct(*DECODED_COLUMNS), {"ignoreNullFields": "false"})
        written.where(F.col("batch_id") == batch_id).select(line.alias("line")).foreachPartition(print_lines)

    return (records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def console_sink(spark: SparkSession, root: str) -> DataFrame:
    """Print every decoded submission of the log and return the printed rows.

    A console has no past to go on from, so each run starts at the earliest record:
    the stream's own notes are removed once it has ended."""
    ws = workspace(spark, "console_sink")
    start_console_log(decoded_submission_stream(_messages_stream(spark, root)), f"{ws}/console", f"{ws}/checkpoint",
                      trigger=FINITE).awaitTermination()
    discard(spark, f"{ws}/checkpoint")
    return read_batches(spark, f"{ws}/console", schemas.RAW_SUBMISSIONS).select(*DECODED_COLUMNS)


def stream_fan_out(spark: SparkSession, root: str) -> DataFrame:
    """One decoded stream feeding two independent queries (raw table and
    console), each with its own checkpoint, offsets and batch ids."""
    ws = workspace(spark, "stream_fan_out")
    records = decoded_submission_stream(_messages_stream(spark, root))
    raw_q = store.start_store(records, f"{ws}/raw", f"{ws}/raw_checkpoint", trigger=FINITE)
    console_q = start_console_log(records, f"{ws}/console", f"{ws}/console_checkpoint", trigger=FINITE)
    for q in (raw_q, console_q):
        q.awaitTermination()
    raw = store.read_raw(spark, f"{ws}/raw").drop("batch_id")
    console = read_batches(spark, f"{ws}/console", schemas.RAW_SUBMISSIONS).drop("batch_id")
    cols = ["partition", "offset", *DECODED_COLUMNS]
    return (raw.select(F.lit("raw").alias("sink"), *cols)
            .unionByName(console.select(F.lit("console").alias("sink"), *cols)))


def start_clean_copy(messages: DataFrame, path: str, checkpoint: str, trigger=None):
    """Copy the log with each (topic, partition, offset) once. Seen keys are kept in
    the checkpoint's state store; the file sink's own log makes each appended file
    visible exactly once."""
    return (unique_records(messages).writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def stream_dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    """A clean copy of the log without landing copies."""
    ws = workspace(spark, "stream_dedup_messages")
    start_clean_copy(_messages_stream(spark, root), f"{ws}/clean", f"{ws}/checkpoint", FINITE).awaitTermination()
    return spark.read.schema(schemas.MESSAGES).parquet(f"{ws}/clean")


def stream_karma_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Streamed submissions joined with current author karma (stream-static)."""
    ws = workspace(spark, "stream_karma_refresh")
    records = decoded_submission_stream(_messages_stream(spark, root))
    authors = read_table(spark, root, "authors").select(F.col("name"), F.col("comment_karma").alias("current_karma"))
    joined = (records.join(authors, F.col("author") == F.col("name"), "inner")
              .select("partition", "offset", "author", F.col("comment_karma").alias("sent_karma"),
                      "current_karma",
                      (F.col("current_karma").cast("bigint") - F.col("comment_karma")).alias("karma_change")))
    q = (joined.writeStream.format("parquet").option("path", f"{ws}/out")
         .option("checkpointLocation", f"{ws}/checkpoint").outputMode("append").trigger(**FINITE).start())
    q.awaitTermination()
    schema = "partition INT, offset BIGINT, author STRING, sent_karma INT, current_karma INT, karma_change BIGINT"
    return spark.read.schema(schema).parquet(f"{ws}/out")


WINDOW_COUNT_KINDS = {"r": "records", "p": "posts", "a": "authors"}
INCREMENTS = "window_start TIMESTAMP, kind STRING, n BIGINT, day BIGINT, batch_id BIGINT"


def start_window_counts(records: DataFrame, increments_path: str, checkpoint: str,
                        minutes: int = 10, trigger=None, updates_path: str | None = None):
    """Exact per-window record, post and author counts, late records included.

    Each record contributes the distinct keys (window, 'r', record key),
    (window, 'p', id) and (window, 'a', author); a stateful de-duplication
    passes each key once, so every micro-batch only adds counts. The
    per-batch increments are written replay-safely; totals are their sums.
    With ``updates_path`` each micro-batch also emits the current totals of
    the windows it touched; increments lie in folders by day, and only those
    windows' days are read.
    """
    step = minutes * 60 * MICROS_PER_SECOND
    ws = truncate_micros(F.col("timestamp"), step).alias("window_start")
    keyed = records.select(ws, F.explode(F.array(
        F.struct(F.lit("r").alias("kind"),
                 F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("val")),
        F.struct(F.lit("p").alias("kind"), F.col("id").alias("val")),
        F.struct(F.lit("a").alias("kind"), F.col("author").alias("val")))).alias("k"))
    keys = (keyed.select("window_start", "k.kind", "k.val").where(F.col("val").isNotNull())
            .dropDuplicates(["window_start", "kind", "val"]))

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("window_start", "kind").agg(F.count(F.lit(1)).alias("n"))
        day = F.floor(F.unix_seconds("window_start") / 86_400)
        overwrite_batch(counts.withColumn("day", day), increments_path, batch_id, "day")
        if updates_path:
            earlier = read_batches(batch.sparkSession, increments_path, INCREMENTS).where(F.col("batch_id") <= batch_id)
            touched = earlier.where(F.col("batch_id") == batch_id).select("day", "window_start").distinct()
            # The days of one micro-batch's records; as literals they prune folders.
            days = [row.day for row in touched.select("day").distinct().collect()]
            totals = sum_increments(earlier.where(F.col("day").isin(days))
                                    .join(touched, ["day", "window_start"], "left_semi"), minutes)
            overwrite_batch(totals, updates_path, batch_id)

    return (keys.writeStream.outputMode("append").foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def window_totals(spark: SparkSession, increments_path: str, minutes: int = 10) -> DataFrame:
    """Per-window totals from all batches' increments."""
    return sum_increments(read_batches(spark, increments_path, INCREMENTS), minutes)


def sum_increments(increments: DataFrame, minutes: int) -> DataFrame:
    """One row per window with its record, post and author counts."""
    sums = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).cast("bigint").alias(name)
            for k, name in WINDOW_COUNT_KINDS.items()]
    return (increments.groupBy("window_start").agg(*sums)
            .select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
                    "records", "posts", "authors"))


def stream_window_counts(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, "stream_window_counts")
    records = decoded_submission_stream(_messages_stream(spark, root), dedupe=False)
    q = start_window_counts(records, f"{ws}/increments", f"{ws}/checkpoint", trigger=FINITE,
                            updates_path=f"{ws}/updates")
    q.awaitTermination()
    return window_totals(spark, f"{ws}/increments")


def start_approx_distinct_posts(records: DataFrame, updates_path: str, checkpoint: str,
                                rsd: float = 0.01, trigger=None):
    """Hourly approximate distinct posts; each window's HyperLogLog sketch is
    the aggregation state in the checkpoint, and updated windows are emitted
    every micro-batch."""
    agg = (records.groupBy(F.window("timestamp", "1 hour").alias("w"))
           .agg(F.approx_count_distinct("id", rsd).alias("approx_posts"))
           .select(F.col("w.start").alias("window_start"), "approx_posts"))

    def process(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, updates_path, batch_id)

    return (agg.writeStream.outputMode("update").foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "0 seconds"})).start())


def approx_distinct_posts_stream(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, "approx_distinct_posts_stream")
    records = decoded_submission_stream(_messages_stream(spark, root), dedupe=False)
    q = start_approx_distinct_posts(records, f"{ws}/updates", f"{ws}/checkpoint", trigger=FINITE)
    q.awaitTermination()
    upd = read_batches(spark, f"{ws}/updates", "window_start TIMESTAMP, approx_posts BIGINT, batch_id BIGINT")
    return (upd.groupBy("window_start")
            .agg(F.max_by("approx_posts", "batch_id").cast("bigint").alias("approx_posts")))


def stream_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """The storing stream with per-micro-batch summaries: raw rows first,
    then one summary row per non-empty micro-batch; returns the summaries."""
    ws = workspace(spark, "stream_batch_summary")
    records = decoded_submission_stream(_messages_stream(spark, root))
    q = store.start_store(records, f"{ws}/raw", f"{ws}/checkpoint", f"{ws}/summary", trigger=FINITE)
    q.awaitTermination()
    return store.read_summaries(spark, f"{ws}/summary")


def live_thread_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every post's comments on the first two levels, and its replies that still wait
    for their parent, counted as comments land."""
    return threads.count_landed_threads(spark, table_path(root, "comments"), workspace(spark, "live_thread_counts"))


def store_topic_log(spark: SparkSession, root: str) -> DataFrame:
    """Store the submissions topic read by position: the checkpoint holds an offset for
    each log partition, as with a broker."""
    ws = workspace(spark, "store_topic_log")
    spark.dataSource.register(TopicLog)
    log = (spark.readStream.format("topic_log").option("topic", schemas.SUBMISSION_TOPIC)
           .load(table_path(root, "messages")))
    store.start_store(decoded_submission_stream(log), f"{ws}/raw", f"{ws}/checkpoint", trigger=FINITE).awaitTermination()
    return store.read_raw(spark, f"{ws}/raw").drop("batch_id")
