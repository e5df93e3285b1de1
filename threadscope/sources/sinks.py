"""Writers: topic folders, replay-safe batch tables, the summary table and
the bounded raw table with its quarantine.

Parquet folders stand in for the message broker and the database; the Kafka
and JDBC paths take the same DataFrames with ``format``/``options``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..operators.quality import check_sink_contract


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds any data file. Markers, hidden files and all that
    lies in a hidden folder do not count: an interrupted write leaves its files
    below ``_temporary``."""
    if not _exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    top = fs.makeQualified(p).toString()
    files = fs.listFiles(p, True)
    while files.hasNext():
        inside = files.next().getPath().toString()[len(top):].strip("/")
        if not any(part.startswith((".", "_")) for part in inside.split("/")):
            return True
    return False


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (none when it is missing)."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    p, fs = _fs_path(spark, path)
    fs.create(p, True).close()


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made in this same run and needs no longer."""
    p, fs = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def drop_batch(spark: SparkSession, path: str, batch_id: int) -> None:
    """Remove partition ``batch_id=<id>`` of a batch table. Only the storing
    stream calls this, for a partition it wrote moments before in the same
    micro-batch, when that batch is diverted to quarantine."""
    discard(spark, f"{path}/batch_id={batch_id}")


def publish_topic(messages: DataFrame, path: str, topic: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> None:
    """Append ``value`` rows as unkeyed messages of ``topic``.

    With ``fmt='kafka'`` ``path`` is ignored and ``options`` must carry the
    broker settings; offline, messages land in ``<path>/topic=<topic>/``.
    """
    out = messages.select(F.lit(topic).alias("topic"), "value")
    if fmt == "kafka":
        out.write.format("kafka").options(**(options or {})).save()
        return
    out.write.mode("append").partitionBy("topic").format(fmt).options(**(options or {})).save(path)


def overwrite_batch(df: DataFrame, path: str, batch_id: int, *within: str) -> None:
    """Write one micro-batch as partition ``batch_id=<id>`` of ``path``,
    replacing that partition only, so a replayed batch never doubles rows.
    With ``within``, the batch has one partition below each value of those
    columns; they must follow from the batch's rows alone."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*within, "batch_id").parquet(path))


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batchsize: int = 10_000, num_partitions: int | None = None) -> None:
    """Append rows to a database table over JDBC.

    Each partition commits on its own, so a replayed micro-batch can append
    its rows again: this path is at-least-once, unlike the partition-overwrite
    Parquet table. ``num_partitions`` caps concurrent connections.
    """
    props = {**properties, "batchsize": str(batchsize)}
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
        df = df.coalesce(num_partitions)
    df.write.jdbc(url, table, mode="append", properties=props)


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a batch-partitioned table back with its declared schema (the
    partition value would otherwise be inferred as INT)."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


BATCHES_PER_DAY = 24 * 60 * 2


def write_summary(summary: DataFrame, path: str) -> None:
    """Merge summaries into the stored summary table: at most one row per
    batch_id, the first write wins, stored rows are never rewritten.

    The table is partitioned by the day of its 30-second batches, so files
    follow days and not batches, and only days with new rows are looked at."""
    spark = summary.sparkSession
    new = (summary.withColumn("batch_id", F.col("batch_id").cast("double")).dropDuplicates(["batch_id"])
           .withColumn("day", F.floor(F.col("batch_id") / BATCHES_PER_DAY)))
    if has_data(spark, path):
        stored = spark.read.schema(_SUMMARY_FILES).parquet(path).select("day", "batch_id")
        new = new.join(stored, ["day", "batch_id"], "left_anti")
    new.repartition("day").write.mode("append").partitionBy("day").parquet(path)


_SUMMARY_FILES = schemas.STORED_RESULTS.simpleString()[len("struct<"):-1].replace(":", " ") + ", day bigint"


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The stored summary table."""
    return spark.read.schema(_SUMMARY_FILES).parquet(path).drop("day")


def write_checked(rows: DataFrame, accepted_path: str, rejected_path: str, limit: int = 255) -> DataFrame:
    """Split rows by the bounded table's text limit: accepted rows go to the
    raw table, rejected rows with their reason to the quarantine table.
    Returns every row with ``accepted`` and ``reason``."""
    checked = check_sink_contract(rows, limit)
    checked.where("accepted").drop("accepted", "reason").write.mode("append").parquet(accepted_path)
    checked.where("NOT accepted").drop("accepted").write.mode("append").parquet(rejected_path)
    return checked


def guard_fresh_checkpoint(spark: SparkSession, checkpoint: str, *targets: str) -> None:
    """Refuse to start a new checkpoint against non-empty targets: a new
    checkpoint restarts batch ids at 0, which would collide with stored ids."""
    started = has_data(spark, os.path.join(checkpoint, "offsets")) if checkpoint else False
    if not started:
        for t in targets:
            if has_data(spark, t):
                raise RuntimeError(f"refusing a fresh checkpoint at {checkpoint}: target {t} is not empty")
