"""Audits of streams: deliveries that were late or lost, and saved state against
the copy that it stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.messages import RECORD_KEY
from ..sources.landing import read_stream_table

PUBLISHED = "partition INT, offset BIGINT, id STRING, published_at TIMESTAMP"
STORED = "partition INT, offset BIGINT, stored_at TIMESTAMP"
_MARKS = "partition INT, offset BIGINT, at TIMESTAMP"


def undelivered(published: DataFrame, stored: DataFrame, in_time: str = "60 seconds", horizon: str = "1 day",
                disorder: str = "366 days") -> DataFrame:
    """Published records that were stored late or never, as a stream: ``partition``,
    ``offset``, ``id``, ``published_at``, ``stored_at`` (null if never) and ``status``.

    Both streams may land in any order. ``disorder`` is how much older than the newest
    record a landing one may be: anything older is not seen, and state is kept that
    long. A record is lost once both streams have passed it by ``disorder`` and
    ``horizon`` without its being stored.
    """
    sent = (published.withWatermark("published_at", disorder)
            .dropDuplicates(["partition", "offset", "published_at"]))
    kept = (stored.select(F.col("partition").alias("_partition"), F.col("offset").alias("_offset"), "stored_at")
            .withWatermark("stored_at", disorder).dropDuplicates(["_partition", "_offset", "stored_at"]))
    same = (F.col("partition") == F.col("_partition")) & (F.col("offset") == F.col("_offset"))
    near = (F.col("stored_at") >= F.col("published_at")) & (
        F.col("stored_at") <= F.col("published_at") + F.expr(f"INTERVAL {horizon}"))
    late = F.col("stored_at") > F.col("published_at") + F.expr(f"INTERVAL {in_time}")
    return (sent.join(kept, same & near, "left_outer").where(F.col("stored_at").isNull() | late)
            .select("partition", "offset", "id", "published_at", "stored_at",
                    F.when(F.col("stored_at").isNull(), "lost").otherwise("late").alias("status")))


def audit_deliveries(spark: SparkSession, published_path: str, stored_path: str, folder: str, close: bool = True,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """List the landed records that were stored late or never.

    The records of both folders are read to their ends. With ``close``, a mark from far
    in the future then tells both streams that nothing more will land, so that the
    newest records are judged too. Without it the audit can go on later from the same
    ``folder``; once closed, it stays closed.
    """
    marks = f"{folder}/marks"
    spark.createDataFrame([], _MARKS).write.mode("append").parquet(marks)

    def run() -> None:
        def side(path: str, schema: str, at: str) -> DataFrame:
            landed = read_stream_table(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
            mark = read_stream_table(spark, marks, _MARKS).withColumnRenamed("at", at)
            return landed.unionByName(mark, allowMissingColumns=True)

        found = undelivered(side(published_path, PUBLISHED, "published_at"), side(stored_path, STORED, "stored_at"))
        (found.writeStream.format("parquet").option("path", f"{folder}/found")
         .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination())

    run()
    if close:
        # No record has a negative partition; the two marks meet, so neither is listed.
        spark.sql("SELECT -1 AS partition, -1L AS offset, TIMESTAMP '9000-01-01' AS at").write.mode("append").parquet(marks)
        run()
    return spark.read.schema(f"{PUBLISHED}, stored_at TIMESTAMP, status STRING").parquet(f"{folder}/found")


def seen_keys(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The record keys that a stream without copies has saved as seen, read from its
    checkpoint. Reading changes nothing there."""
    return spark.read.format("statestore").load(checkpoint).select(*[f"key.{name}" for name in RECORD_KEY])


def compare_keys(state: DataFrame, copy: DataFrame) -> DataFrame:
    """Record keys that only the state or only the copy holds, each once, with
    ``status`` 'missing_in_copy' or 'missing_in_state'."""
    sides = (state.select(*RECORD_KEY, F.lit(1).alias("in_state"), F.lit(0).alias("in_copy"))
             .unionByName(copy.select(*RECORD_KEY, F.lit(0).alias("in_state"), F.lit(1).alias("in_copy"))))
    held = sides.groupBy(*RECORD_KEY).agg(F.max("in_state").alias("in_state"), F.max("in_copy").alias("in_copy"))
    return held.where("in_state <> in_copy").select(
        *RECORD_KEY, F.when(F.col("in_copy") == 0, "missing_in_copy").otherwise("missing_in_state").alias("status"))
