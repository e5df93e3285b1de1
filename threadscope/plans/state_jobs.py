"""Jobs that maintain stored tables: summaries, the bounded raw table, the
per-post state and the profile history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import schemas
from ..functions.timeutil import utc_day
from ..operators import listings as lops
from ..operators import messages as mops
from ..operators.enrich import LISTING_KEY, distinct_listings, enrich_submissions
from ..operators.leaders import batch_summary, submissions_with_batch
from ..session import cut_lineage, workspace
from ..sources.buckets import land_bucketed, open_bucketed
from ..sources.landing import read_table
from ..sources.sinks import child_names, read_summary, touch, write_checked
from ..sources.sinks import write_summary as merge_summary


def check_sink_contract(spark: SparkSession, root: str) -> DataFrame:
    """Decoded submissions split by the raw table's 255-character limit:
    accepted rows to the bounded table, rejected rows with a reason to
    quarantine. Returns every record with its outcome."""
    ws = workspace(spark, "check_sink_contract")
    rows = mops.decode_messages(read_table(spark, root, "messages"))
    write_checked(rows, f"{ws}/raw", f"{ws}/quarantine")
    acc = spark.read.parquet(f"{ws}/raw").withColumn("accepted", F.lit(True)).withColumn(
        "reason", F.lit(None).cast("string"))
    rej = spark.read.parquet(f"{ws}/quarantine").withColumn("accepted", F.lit(False))
    return acc.unionByName(rej).select("partition", "offset", "id", "title", "author", "accepted", "reason")


def write_summary(spark: SparkSession, root: str) -> DataFrame:
    """Merge summaries recomputed from the log into a copy of the stored
    summary table, first write wins, and return the merged table."""
    ws = workspace(spark, "write_summary")
    merge_summary(read_table(spark, root, "stored_results"), f"{ws}/summary")
    fresh = batch_summary(submissions_with_batch(read_table(spark, root, "messages"), dedupe=False))
    merge_summary(fresh, f"{ws}/summary")
    return read_summary(spark, f"{ws}/summary")


def last_commit(spark: SparkSession, state_dir: str) -> int:
    """Number of the last completed merge under ``state_dir`` (-1 if none):
    the largest marker name in ``commits/`` (a listing, not a Spark job)."""
    done = [int(n) for n in child_names(spark, f"{state_dir}/commits") if n.isdigit()]
    return max(done, default=-1)


def commit(spark: SparkSession, state_dir: str, n: int) -> None:
    """Mark merge ``n`` complete with an empty marker, written after the
    merge's data."""
    touch(spark, f"{state_dir}/commits/{n}")


def merge_post_state(spark: SparkSession, state_dir: str, listings: DataFrame) -> DataFrame:
    """Upsert observations into the post-state table at ``state_dir``.

    Layout: ``applied/`` holds the keys of every merged observation,
    ``versions/v=<n>/`` the state after merge n, and ``commits/<n>`` marks a
    merge complete. Observations already applied are skipped, so re-running
    a load (or loading polls in any order) gives the same table, and a merge
    without news writes none; an interrupted merge is redone under the same number.
    """
    last = last_commit(spark, state_dir)
    n = last + 1
    obs = distinct_listings(listings)
    applied_path = f"{state_dir}/applied"
    if last >= 0:
        applied = spark.read.parquet(applied_path).where(F.col("merge") <= last)
        obs = obs.join(applied.select(*LISTING_KEY), LISTING_KEY, "left_anti")
    # Replaces what an interrupted merge left under this number, even by nothing.
    obs.select(*LISTING_KEY).write.mode("overwrite").parquet(f"{applied_path}/merge={n}")
    delta = lops.post_state(obs)
    if last >= 0:
        previous = spark.read.parquet(f"{state_dir}/versions/v={last}")
        if spark.read.parquet(f"{applied_path}/merge={n}").isEmpty():
            return previous
        delta = lops.merge_post_states(previous, delta)
    delta.write.mode("overwrite").parquet(f"{state_dir}/versions/v={n}")
    commit(spark, state_dir, n)
    return spark.read.parquet(f"{state_dir}/versions/v={n}")


def upsert_post_state(spark: SparkSession, root: str) -> DataFrame:
    """Build the post-state table from the landed listings, then apply the
    same listings again to show the merge is idempotent; returns the table."""
    ws = workspace(spark, "upsert_post_state")
    listings = read_table(spark, root, "listings")
    merge_post_state(spark, f"{ws}/state", listings)
    state = merge_post_state(spark, f"{ws}/state", listings)
    return lops.post_state_rows(state)


def merge_profile_history(spark: SparkSession, history_dir: str, profiles: DataFrame) -> DataFrame:
    """Merge decoded profile records into the validity-interval history.

    ``records/merge=<n>/`` keeps each merge's new records with their place in the
    log. The versions of every name that has new ones are derived from all its
    records, so late records, equal timestamps and repeated merges give the
    history that one pass over the log gives; other names keep their versions.

    Each merge writes its records, ``versions/v=<n>/`` and then the marker
    ``commits/<n>``; readers take the last committed version, so an interrupted
    merge leaves the previous history intact and is redone under the same number.
    """
    last = last_commit(spark, history_dir)
    n = last + 1
    place = ["timestamp", "partition", "offset"]
    fresh = profiles.where(F.col("name").isNotNull()).select("name", *place, *mops.PROFILE_CONTENT)
    if last >= 0:
        known = spark.read.parquet(f"{history_dir}/records").where(F.col("merge") <= last)
        fresh = fresh.join(known.select(*place[1:]), place[1:], "left_anti")
    fresh.write.mode("overwrite").parquet(f"{history_dir}/records/merge={n}")
    records = spark.read.parquet(f"{history_dir}/records").where(F.col("merge") <= n)
    touched = records.where(F.col("merge") == n).select("name").distinct()
    versions = mops.number_versions(mops.profile_runs(records.drop("merge").join(touched, "name", "left_semi")))
    if last >= 0:
        stored = spark.read.parquet(f"{history_dir}/versions/v={last}")
        versions = versions.unionByName(stored.join(touched, "name", "left_anti"))
    versions.write.mode("overwrite").parquet(f"{history_dir}/versions/v={n}")
    commit(spark, history_dir, n)
    return spark.read.parquet(f"{history_dir}/versions/v={n}")


def profile_versions(spark: SparkSession, root: str) -> DataFrame:
    """Profile history from the log, merged into a history table twice (the
    second merge is a no-op)."""
    ws = workspace(spark, "profile_versions")
    profiles = mops.decode_profiles(read_table(spark, root, "messages"))
    merge_profile_history(spark, f"{ws}/history", profiles)
    return merge_profile_history(spark, f"{ws}/history", profiles)


def repair_stored(spark: SparkSession, messages: DataFrame, raw_path: str, quarantine_path: str) -> DataFrame:
    """Correct the raw table, partitioned by ``day``, from the log it was read from.

    Days with a repaired record are written anew from the log, so an interrupted
    or repeated repair ends in the same table; other days are not touched. Records
    that stay unreadable go to the quarantine table with their payload. Returns the
    repaired and the quarantined records.
    """
    # Written before it is filtered: a filter on the outcome would decode every
    # payload again for each field it looks at.
    rows = cut_lineage(mops.repaired_submissions(messages).withColumn("day", utc_day(F.col("timestamp"))))
    found = rows.where(F.col("status").isNotNull())
    days = found.where(F.col("status") == "repaired").select("day").distinct()
    (rows.join(days, "day", "left_semi").drop("status", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(raw_path))
    found.where(F.col("status") == "quarantined").write.mode("overwrite").parquet(quarantine_path)
    return found.select("partition", "offset", "status", *schemas.SUBMISSION_FIELDS)


def repair_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Store the log's submissions by day as they decode, then repair that table."""
    ws = workspace(spark, "repair_submissions")
    messages = read_table(spark, root, "messages")
    (mops.decode_messages(messages).withColumn("day", utc_day(F.col("timestamp")))
     .write.partitionBy("day").parquet(f"{ws}/raw"))
    return repair_stored(spark, messages, f"{ws}/raw", f"{ws}/quarantine")


def enrich_from_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Every listing observation as a full submission record, with comments that landed
    in buckets by post: counting and joining them shuffles no comment."""
    ws = workspace(spark, "enrich_from_buckets")
    land_bucketed(read_table(spark, root, "comments"), f"{ws}/comments", "submission_id",
                  int(spark.conf.get("spark.sql.shuffle.partitions")))
    comments = open_bucketed(spark, f"{ws}/comments", schemas.COMMENTS)
    return enrich_submissions(read_table(spark, root, "listings"), read_table(spark, root, "authors"), comments)


def recover_batches(messages: DataFrame, raw_path: str, summary_path: str) -> DataFrame:
    """Store the 30-second batches that the raw table lacks from the log that fed it.

    The raw table is partitioned by ``recovered`` and ``day``. What was stored before
    is neither read beyond its batch ids nor written. Everything recovered is written
    anew for whole days, and the summary keeps a batch's first row, so a repeated or
    interrupted run ends in the same tables. Returns one row per summary: its leaders,
    ``raw_rows`` and whether the batch was ``recovered``.
    """
    spark = messages.sparkSession
    stored = spark.read.parquet(raw_path).where("NOT recovered").select("batch_id").distinct()
    lost = cut_lineage(submissions_with_batch(messages).join(stored, "batch_id", "left_anti")
                       .withColumn("recovered", F.lit(True)).withColumn("day", utc_day(F.col("timestamp"))))
    (lost.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("recovered", "day").parquet(raw_path))
    merge_summary(batch_summary(lost), summary_path)
    rows = spark.read.parquet(raw_path).groupBy("batch_id").agg(F.count("*").alias("raw_rows"),
                                                                F.max(F.col("recovered").cast("boolean")).alias("recovered"))
    return (read_summary(spark, summary_path).withColumn("batch_id", F.col("batch_id").cast("bigint"))
            .join(rows, "batch_id").select("batch_id", "raw_rows", "recovered", *schemas.SUMMARY_LABELS))


UPSERT_POST_STATE_SQL = """
WITH d AS (SELECT DISTINCT ON (poll_id, community, hot_rank) * FROM listings),
s AS (
  SELECT id,
         arg_min(struct_pack(community, hot_rank, title, author, created_utc, ups, downs, num_comments, score,
                             polled_at),
                 (-epoch_us(polled_at), -poll_id, hot_rank, community)) AS latest,
         min(polled_at) AS first_polled_at, count(*) AS n_observations
  FROM d GROUP BY id)
SELECT id, latest.community, latest.hot_rank, latest.title, latest.author, latest.created_utc, latest.ups,
       latest.downs, latest.num_comments, latest.score, first_polled_at, latest.polled_at AS last_polled_at,
       n_observations
FROM s
"""

CHECK_SINK_CONTRACT_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM messages WHERE topic = 'forum.submissions'
), d AS (
  SELECT "partition", "offset",
         CASE WHEN json_type(j, '$.id') <> 'NULL' THEN json_extract_string(j, '$.id') END AS id,
         CASE WHEN json_type(j, '$.title') <> 'NULL' THEN json_extract_string(j, '$.title') END AS title,
         CASE WHEN json_type(j, '$.author') <> 'NULL' THEN json_extract_string(j, '$.author') END AS author
  FROM r
), c AS (
  SELECT *, concat_ws(',', CASE WHEN length(id) > 255 THEN 'id' END,
                           CASE WHEN length(title) > 255 THEN 'title' END,
                           CASE WHEN length(author) > 255 THEN 'author' END) AS why
  FROM d
)
SELECT "partition", "offset", id, title, author, why = '' AS accepted, CASE WHEN why <> '' THEN why END AS reason
FROM c
"""
